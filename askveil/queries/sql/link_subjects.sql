SELECT protected_value AS subject_hash, count(DISTINCT row_id) AS responses,
       count(DISTINCT form_id) AS forms, string_agg(DISTINCT form_id, ',' ORDER BY form_id) AS form_ids,
       min(submitted) AS first_seen, max(submitted) AS last_seen
FROM stored_fields
WHERE method = 'hash' AND value <> ''
GROUP BY ALL
