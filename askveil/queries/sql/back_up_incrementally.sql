SELECT snapshot_at, target_table, count(*) FILTER (snapshot_at = first_at) AS rows_written,
       count(*) AS rows_restored, count(DISTINCT form_id) AS forms,
       sum(strlen(fields_json))::BIGINT AS field_bytes
FROM (
    SELECT *, min(snapshot_at) OVER (PARTITION BY row_id) AS first_at
    FROM raw_rows
    JOIN generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01', INTERVAL 7 DAY)
        AS schedule(snapshot_at)
        ON ingested <= snapshot_at OR snapshot_at = TIMESTAMP '2026-03-01'
)
GROUP BY snapshot_at, target_table
