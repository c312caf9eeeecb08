SELECT delivery_id, (count(a.pos) OVER (PARTITION BY delivery_id ORDER BY a.pos))::INT AS pos,
       j.target_table || '_curated' AS table_name, j.form_id, j.submitted_at, j.respondent_email,
       a.field_name, a.protected_value AS field_value
FROM judged j
LEFT JOIN (SELECT * FROM accepted_answers WHERE field_name IS NOT NULL) a USING (delivery_id)
WHERE j.status_code = 200 AND j.is_phi_form
