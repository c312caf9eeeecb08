SELECT form_id, logged_at AS silent_from,
       lead(logged_at) OVER (PARTITION BY form_id ORDER BY logged_at) AS resumed_at
FROM (SELECT DISTINCT form_id, logged_at FROM executions)
JOIN forms USING (form_id)
WHERE status = 'active'
QUALIFY coalesce(resumed_at, TIMESTAMP '2026-04-01') > silent_from + INTERVAL 24 HOUR
