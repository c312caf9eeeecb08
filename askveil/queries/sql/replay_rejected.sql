SELECT delivery_id, form_id, status_code AS first_code,
       CASE WHEN status_code = 403 AND activated.form_id IS NOT NULL THEN 200
            WHEN status_code <> 404 OR added.status IS NULL THEN status_code
            WHEN len(answers) = 0 THEN 400
            WHEN added.status = 'active' THEN 200
            ELSE 403
       END AS replay_code,
       (replay_code = 200)::BIGINT AS raw_rows
FROM judged
LEFT JOIN activated_forms activated USING (form_id)
LEFT JOIN new_forms added USING (form_id)
WHERE status_code <> 200
