SELECT form_id, form_name, max(logged_at) AS last_execution
FROM forms
LEFT JOIN executions USING (form_id)
WHERE status = 'active'
GROUP BY ALL
HAVING count(*) FILTER (logged_at > TIMESTAMP '2026-03-31') = 0
