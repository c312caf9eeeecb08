-- Each delivery with its outcome under the registry as given.
SELECT v.delivery_id, v.received_at, v.error_count, coalesce(s.form_id, '') AS form_id,
       coalesce(s.response_id, '') AS response_id, s.respondent_email, s.submitted_at, s.answers,
       f.form_name, f.target_table, f.is_phi_form,
       unnest(CASE
           WHEN v.error_count IS NULL
               THEN {status_code: 400, message: 'Invalid JSON in request body'}
           WHEN v.error_count > 0
               THEN (400, format('Payload validation failed: {} error(s)', v.error_count))
           WHEN f.form_id IS NULL THEN (404, 'Unknown form_id: ' || s.form_id)
           WHEN len(s.answers) = 0 THEN (400, 'answers array must not be empty')
           WHEN f.status <> 'active'
               THEN (403, format('Form ''{}'' is not active (status: {})', s.form_id, f.status))
           ELSE (200, 'Response processed successfully')
       END)
FROM verdicts v
LEFT JOIN submissions s USING (delivery_id)
LEFT JOIN forms f ON f.form_id = s.form_id
