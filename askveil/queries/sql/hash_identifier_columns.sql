SELECT row_id, form_id, sha256(response_id) AS response_id,
       sha256(respondent_email) AS respondent_email
FROM raw_responses
