SELECT row_id, pos, field_name,
       CASE deid_method WHEN 'mask' THEN '****'
                        WHEN 'redact' THEN coalesce(replacement, '[REDACTED]')
                        ELSE protected_value END AS field_value
FROM classified_fields
WHERE deid_method IS DISTINCT FROM 'remove'
