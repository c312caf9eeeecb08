WITH edited AS (
    SELECT form_id, any_value(is_phi_form) AS was_phi, bool_or(contains_phi) AS is_phi
    FROM edited_rules
    JOIN forms USING (form_id)
    GROUP BY ALL
    HAVING sum(edits_applied) > 0
), lookup AS (
    SELECT *
    FROM edited_rules, unnest([field_name, question_id]) WITH ORDINALITY AS known(stored_name, way)
    QUALIFY row_number() OVER (PARTITION BY form_id, stored_name ORDER BY way, place DESC) = 1
), compared AS (
    SELECT form_id, CASE WHEN was_phi AND s.question_id IS NOT NULL THEN protected_value END AS before,
           CASE WHEN NOT is_phi OR n.question_id IS NULL THEN NULL
                WHEN NOT n.contains_phi THEN value
                WHEN n.deid_method = 'hash' THEN sha256(value)
                WHEN n.deid_method = 'redact' THEN '[REDACTED]'
                WHEN n.deid_method IS DISTINCT FROM 'generalize' THEN value
                WHEN n.field_type = 'date' THEN regexp_replace(value, '(?s)^(\d{4}-\d\d).*', '\1')
                WHEN n.field_type = 'age' THEN coalesce(decade || '-' || (decade + 9), value)
                ELSE '[GENERALIZED]'
           END AS after
    FROM stored_fields s
    JOIN edited USING (form_id)
    LEFT JOIN lookup n USING (form_id, stored_name)
)
SELECT form_id,
       if(was_phi, coalesce(stored, 0), 0) AS records_before,
       if(is_phi, coalesce(stored, 0), 0) AS records_after,
       count(after) FILTER (before IS NULL) AS fields_released,
       count(before) FILTER (after IS NULL) AS fields_withdrawn,
       count(*) FILTER (before <> after) AS values_changed
FROM edited
LEFT JOIN (SELECT form_id, count(*) AS stored FROM raw_responses GROUP BY ALL) USING (form_id)
LEFT JOIN compared USING (form_id)
GROUP BY ALL
