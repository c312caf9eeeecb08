SELECT form_id, raw_row_id, finding, count(*) AS records, min(curated_id) AS first_curated_id
FROM (
    SELECT c.form_id, raw_row_id, curated_id, unnest([
        if(due.row_id IS NULL, 'not_due', NULL),
        if(due.listed <> coalesce([[f.stored_name, f.value] FOR f IN fields], []), 'differs', NULL),
        if(curated_id > first_id, 'duplicate', NULL),
        if(has_leak, 'leak', NULL),
        if(has_unclassified, 'unclassified', NULL),
        if(contains(respondent_email, '@'), 'clear_address', NULL)]) AS finding
    FROM (SELECT *, min(curated_id) OVER (PARTITION BY form_id, raw_row_id) AS first_id
          FROM shared_rows) c
    LEFT JOIN (
        SELECT row_id, form_id,
               coalesce(list([field_name, field_value] ORDER BY pos) FILTER (pos > 0), []) AS listed
        FROM curated_fields GROUP BY row_id, form_id
    ) due ON due.row_id = raw_row_id AND due.form_id = c.form_id
    LEFT JOIN (
        SELECT curated_id, bool_or(r.question_id IS NULL) AS has_unclassified,
               bool_or(o.is_sensitive AND o.value <> '') AS has_leak
        FROM (SELECT curated_id, form_id, raw_row_id, unnest(fields, recursive := true)
              FROM shared_rows) s
        LEFT JOIN (
            SELECT form_id, stored_name, question_id
            FROM rules, unnest([field_name, question_id]) WITH ORDINALITY AS known(stored_name, way)
            QUALIFY row_number() OVER (
                PARTITION BY form_id, stored_name ORDER BY way, rule_pos DESC) = 1
        ) r ON r.form_id = s.form_id AND r.stored_name = s.stored_name
        LEFT JOIN classified_fields o ON o.row_id = raw_row_id AND o.form_id = s.form_id
            AND o.question_id = r.question_id AND o.value = s.value
        GROUP BY curated_id
    ) USING (curated_id)
)
WHERE finding IS NOT NULL
GROUP BY form_id, raw_row_id, finding
UNION ALL
SELECT DISTINCT form_id, row_id, 'missing', 0, NULL
FROM curated_fields
ANTI JOIN (SELECT form_id, raw_row_id AS row_id FROM curated_responses) USING (form_id, row_id)
