-- The answers of accepted deliveries, each with its rule, if any, and its protected value.
SELECT a.*, r.field_name, r.field_type, if(r.contains_phi, r.deid_method, NULL) AS method,
       try_cast(replace(regexp_extract(trim(answer, E' \t\r\n'), '^[+-]?\d(_?\d){0,17}$'), '_', '')
                AS BIGINT) AS age,
       age - (age % 10 + 10) % 10 AS decade,
       CASE WHEN method = 'hash' THEN sha256(answer)
            WHEN method = 'redact' THEN '[REDACTED]'
            WHEN method IS DISTINCT FROM 'generalize' THEN answer
            WHEN field_type = 'date' THEN regexp_replace(answer, '(?s)^(\d{4}-\d\d).*', '\1')
            WHEN field_type = 'age' THEN coalesce(decade || '-' || (decade + 9), answer)
            ELSE '[GENERALIZED]'
       END AS protected_value
FROM (
    SELECT judged.* EXCLUDE (answers), pos::INT AS pos, unnest(item)
    FROM judged, unnest(answers) WITH ORDINALITY AS listed(item, pos)
    WHERE status_code = 200
) a
LEFT JOIN rules r USING (form_id, question_id)
