SELECT 'response' AS alert_kind, delivery_id AS source_id, received_at AS failed_at, status_code,
       message AS error, form_id, form_name, response_id
FROM judged
WHERE status_code <> 200
UNION ALL
SELECT 'registration', request_id, received_at, 400, error, NULL, NULL, NULL
FROM registrations
WHERE error IS NOT NULL
