SELECT *
FROM slow_windows
