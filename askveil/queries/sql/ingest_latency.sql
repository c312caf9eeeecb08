SELECT target_table, date_trunc('month', ingested)::DATE AS month_start, count(*) AS responses,
       count(*) FILTER (delay < 300) AS within_target, count(*) FILTER (delay > 900) AS overdue,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(ingested) - epoch_us(submitted)) / 1e6 AS delay FROM raw_rows)
WHERE delay IS NOT NULL
GROUP BY 1, 2
