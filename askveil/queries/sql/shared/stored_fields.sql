-- Each stored field with its rule, if any, and its protected value.
SELECT s.*, r.* EXCLUDE (form_id, stored_name, way),
       if(r.contains_phi AND r.deid_method IN ('hash', 'redact', 'generalize'), r.deid_method, 'none')
           AS method,
       trim(value, E' \t\r\n') AS trimmed,
       try_cast(replace(regexp_extract(trimmed, '^[+-]?\d(_?\d){0,17}$'), '_', '') AS BIGINT) AS age,
       age - (age % 10 + 10) % 10 AS decade,
       CASE field_type WHEN 'date' THEN nullif(regexp_extract(value, '^\d{4}-\d\d'), '')
                       WHEN 'age' THEN decade || '-' || (decade + 9)
                       ELSE '[GENERALIZED]' END AS by_field_type,
       CASE method WHEN 'hash' THEN sha256(value)
                   WHEN 'redact' THEN '[REDACTED]'
                   WHEN 'generalize' THEN coalesce(by_field_type, value)
                   ELSE value END AS protected_value
FROM (
    SELECT raw_rows.* EXCLUDE (fields, fields_json), pos::INT AS pos, unnest(field)
    FROM raw_rows, unnest(fields) WITH ORDINALITY AS listed(field, pos)
) s
LEFT JOIN (
    SELECT *
    FROM rules, unnest([field_name, question_id]) WITH ORDINALITY AS known(stored_name, way)
    QUALIFY row_number() OVER (PARTITION BY form_id, stored_name ORDER BY way, rule_pos DESC) = 1
) r USING (form_id, stored_name)
