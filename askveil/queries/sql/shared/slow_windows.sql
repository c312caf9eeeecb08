-- The five-minute windows whose executions took more than 30 seconds on average.
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS executions, avg(duration_ms) AS mean_ms
FROM executions
GROUP BY 1
HAVING mean_ms > 30000
