-- Every day from the first execution to the last.
SELECT unnest(generate_series(min(logged_at)::DATE, max(logged_at)::DATE, INTERVAL 1 DAY))::DATE
           AS metric_day
FROM executions
