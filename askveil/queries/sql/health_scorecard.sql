WITH runs AS (
    SELECT logged_at::DATE AS metric_day, count(*) AS total, count(*) FILTER (NOT success) AS failed,
           avg(success::INT) AS rate, avg(duration_ms) AS mean
    FROM executions
    GROUP BY ALL
), writes AS (
    SELECT logged_at::DATE AS metric_day, avg(duration_ms) AS latency
    FROM log_records
    WHERE item_type = 'dependency' AND dependency_name = 'table-write'
    GROUP BY ALL
)
SELECT metric_day, metric, metric_value,
       CASE WHEN metric_value IS NULL THEN 'no_data' WHEN is_healthy THEN 'healthy'
            WHEN is_concern THEN 'concern' ELSE 'watch' END AS grade
FROM calendar
LEFT JOIN runs USING (metric_day)
LEFT JOIN writes USING (metric_day),
LATERAL (VALUES
    ('executions', coalesce(total, 0)::DOUBLE, total > 0, true),
    ('failures', coalesce(failed, 0), coalesce(failed, 0) = 0, true),
    ('success_rate', rate, rate > 0.99, rate < 0.95),
    ('mean_duration_ms', mean, mean < 10000, mean > 30000),
    ('write_latency_ms', latency, latency < 5000, latency > 15000)
) AS graded(metric, metric_value, is_healthy, is_concern)
