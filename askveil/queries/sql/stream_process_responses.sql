SELECT delivery_id, form_id, status_code, (status_code = 200)::BIGINT AS raw_rows,
       (status_code = 200 AND is_phi_form)::BIGINT AS curated_rows,
       (status_code <> 200)::BIGINT AS rejected_rows
FROM judged
