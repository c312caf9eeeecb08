SELECT row_id, target_table, response_id, form_id, submitted_at, respondent_email, ingested_at,
       fields_json
FROM raw_rows
WHERE ingested <= TIMESTAMP '2026-01-04'
