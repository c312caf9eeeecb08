SELECT form_id, grain, date_trunc(grain, submitted)::DATE AS period_start, count(*) AS responses
FROM raw_rows, (VALUES ('day'), ('week'), ('month')) AS grains(grain)
WHERE submitted IS NOT NULL
GROUP BY ALL
