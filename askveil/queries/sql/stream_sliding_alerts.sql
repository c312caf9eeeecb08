SELECT alert_rule, make_timestamp(start) AS window_start,
       make_timestamp(start + minutes * 60_000_000) AS window_end,
       count(*) AS executions, avg(observed) AS metric_value
FROM (
    SELECT alert_rule, minutes, highest,
           (epoch_us(logged_at) // 60_000_000 - unnest(range(minutes))) * 60_000_000 AS start,
           if(alert_rule = 'failure_rate', (success IS FALSE)::DOUBLE,
              if(isfinite(duration_ms), duration_ms, NULL)) AS observed
    FROM app_requests,
         (VALUES ('failure_rate', 15, 0.05::DOUBLE), ('slow_executions', 5, 30000))
             AS alert_rules(alert_rule, minutes, highest)
)
WHERE start + (minutes + 10) * 60_000_000 <= (SELECT max(epoch_us(logged_at)) FROM app_requests)
GROUP BY alert_rule, start, minutes, highest
HAVING metric_value > highest
