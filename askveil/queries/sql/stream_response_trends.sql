SELECT form_id, submitted::DATE AS submitted_date, count(*) AS responses,
       max(ingested) AS last_ingested
FROM raw_rows
WHERE submitted IS NOT NULL
GROUP BY ALL
