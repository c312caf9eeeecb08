SELECT 'failure_rate' AS alert_rule, window_start, window_end, executions, failure_rate AS metric_value
FROM failing_windows
UNION ALL
SELECT 'slow_executions', window_start, window_end, executions, mean_ms
FROM slow_windows
