SELECT metric_day, if(bool_or(is_observed), 5 * count(window_start), NULL) AS down_minutes,
       1 - down_minutes / 1440 AS uptime, uptime > 0.99 AS meets_target
FROM (SELECT *, metric_day IN (SELECT logged_at::DATE FROM executions) AS is_observed FROM calendar)
LEFT JOIN down_windows ON window_start::DATE = metric_day
GROUP BY metric_day
