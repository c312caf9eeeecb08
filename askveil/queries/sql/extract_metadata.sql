SELECT delivery_id, form_id, is_passthrough, response_id,
       response_id = '' OR response_id LIKE 'raw-%' AS needs_surrogate,
       respondent_email, submitted_at
FROM submissions
