SELECT source, source_id, pos, form_id, question_id, field_name, method,
       CASE method WHEN 'none' THEN value
                   WHEN 'hash' THEN sha256(value)
                   WHEN 'mask' THEN '****'
                   WHEN 'redact' THEN coalesce(replacement, '[REDACTED]')
                   WHEN 'generalize' THEN coalesce(coarse, '[GENERALIZED]')
       END AS protected_value
FROM (
    SELECT *, trim(value, E' \t\r\n') AS trimmed,
           try_cast(replace(regexp_extract(trimmed, '^[+-]?\d(_?\d){0,17}$'), '_', '') AS BIGINT)
               AS age,
           if(granularity = 'range_5', 5, 10) AS width,
           age - (age % width + width) % width AS low,
           if(trimmed LIKE '0000%', NULL,
              try_cast(regexp_extract(trimmed, '^\d{4}-\d\d-\d\d') AS DATE)) AS d,
           CASE WHEN granularity IS NULL AND field_type = 'date'
                    THEN nullif(regexp_extract(value, '^\d{4}-\d\d'), '')
                WHEN granularity IS NULL AND field_type = 'age'
                     OR granularity IN ('decade', 'range_5') AND NOT contains(value, '_')
                    THEN low || '-' || (low + width - 1)
                WHEN granularity = 'year' THEN strftime(d, '%Y')
                WHEN granularity = 'quarter' THEN strftime(d, '%Y-Q') || quarter(d)
                WHEN granularity = 'month' THEN strftime(d, '%Y-%m')
                WHEN granularity = 'prefix_3' THEN left(replace(value, ' ', ''), 3)
                WHEN granularity = 'prefix_4' THEN left(replace(value, ' ', ''), 4)
           END AS coarse
    FROM (
        SELECT 'stored' AS source, row_id AS source_id, pos, form_id,
               coalesce(question_id, stored_name) AS question_id, value
        FROM stored_fields
        UNION ALL
        SELECT 'delivered', delivery_id, pos, form_id, question_id, answer FROM accepted_answers
    )
    JOIN migrated_rules USING (form_id, question_id)
)
WHERE method <> 'remove'
