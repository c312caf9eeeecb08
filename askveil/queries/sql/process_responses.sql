SELECT delivery_id, form_id, if(status_code = 200, 'success', 'error') AS outcome, status_code, message,
       CASE WHEN status_code = 200 THEN target_table || '_raw' END AS raw_table,
       CASE WHEN status_code = 200 AND is_phi_form THEN target_table || '_curated' END AS curated_table
FROM judged
