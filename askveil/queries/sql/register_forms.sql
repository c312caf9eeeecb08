SELECT r.request_id, if(error IS NULL, 200, 400) AS status_code,
       coalesce(error, if(r.request_id = e.request_id, e.status, 'already_registered')) AS outcome,
       e.form_id, e.form_name, e.target_table
FROM registrations r
LEFT JOIN (SELECT * FROM forms UNION ALL BY NAME SELECT * FROM new_forms) e
    ON e.form_id = CASE WHEN error IS NULL THEN r.form_id END
