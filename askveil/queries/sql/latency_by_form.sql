SELECT form_id, count(*) AS executions, avg(duration_ms) AS mean_ms,
       list(duration_ms ORDER BY duration_ms NULLS LAST)[ceil(0.95 * count(duration_ms))::BIGINT]
           AS p95_ms
FROM executions
WHERE function_name = 'process-response' AND logged_at > TIMESTAMP '2026-03-31'
GROUP BY ALL
