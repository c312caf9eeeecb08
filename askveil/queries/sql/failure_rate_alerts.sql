SELECT *
FROM failing_windows
