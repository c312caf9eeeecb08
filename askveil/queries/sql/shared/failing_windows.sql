-- The fifteen-minute windows in which more than 5% of the executions failed.
SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS executions, count(*) FILTER (NOT success) AS failures,
       failures / count(*) AS failure_rate
FROM executions
GROUP BY 1
HAVING 20 * failures > count(*)
