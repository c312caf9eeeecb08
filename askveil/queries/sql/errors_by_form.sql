SELECT form_id, count(*) AS failure_count, max(logged_at) AS last_failure
FROM executions
WHERE NOT success AND logged_at > TIMESTAMP '2026-03-25'
GROUP BY ALL
