-- The curated layer that the raw layer gives. A record without fields has one row, at position 0.
SELECT r.row_id, r.target_table, r.form_id, r.response_id, r.respondent_email, r.submitted,
       f.department, c.field_name, c.protected_value AS field_value, c.value, c.is_sensitive,
       (count(c.pos) OVER (PARTITION BY r.row_id ORDER BY c.pos))::INT AS pos
FROM raw_rows r
JOIN forms f USING (form_id)
LEFT JOIN classified_fields c USING (row_id)
WHERE f.is_phi_form
