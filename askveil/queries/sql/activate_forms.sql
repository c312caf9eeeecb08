SELECT request_id, form_id, status_code, message,
       CASE WHEN message LIKE 'PHI fields%' THEN array_to_string(unconfigured, '|') END
           AS unconfigured_fields
FROM activations
