-- The stored fields that have a rule, with the number that their protected value spells, if any.
SELECT *,
       try_cast(regexp_extract(trim(protected_value, E' \t\r\n'), '^[+-]?\d{1,18}$') AS BIGINT)
           AS protected_number,
       pos = min(pos) OVER (PARTITION BY row_id, field_name) AS is_first
FROM stored_fields
WHERE question_id IS NOT NULL
