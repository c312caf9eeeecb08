SELECT row_id, pos, form_id, '[REDACTED]' AS respondent_email, field_name,
       CASE WHEN NOT is_sensitive THEN value
            WHEN deid_method = 'hash' THEN sha256(value)
            WHEN deid_method = 'generalize' THEN coalesce(by_field_type, '[GENERALIZED]')
            WHEN deid_method = 'mask' THEN '****'
            ELSE '[REDACTED]'
       END AS field_value
FROM classified_fields
WHERE NOT is_sensitive OR deid_method IS DISTINCT FROM 'remove'
