SELECT delivery_id, if(received_at < TIMESTAMP '2026-03-16', 1, 2) AS registry_version, form_id,
       if(registry_version = 2 AND status_code = 403
          AND form_id IN (SELECT form_id FROM activated_forms), 200, status_code) AS status_code
FROM judged
