SELECT delivery_id,
       CASE WHEN error_count = 0 THEN 'valid' WHEN error_count > 0 THEN 'invalid' ELSE 'not_json' END
           AS verdict,
       error_count
FROM verdicts
