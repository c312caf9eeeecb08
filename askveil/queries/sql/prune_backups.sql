SELECT snapshot_at, target_table, count(*) FILTER (snapshot_at = first_at) AS rows_written,
       count(*) AS rows_restored, count(DISTINCT form_id) AS forms,
       sum(strlen(fields_json))::BIGINT AS field_bytes
FROM (
    SELECT *, min(snapshot_at) OVER (PARTITION BY row_id) AS first_at
    FROM raw_rows
    ANTI JOIN erased_forms USING (form_id)
    JOIN unnest([TIMESTAMP '2026-02-22', TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01'])
        AS kept(snapshot_at)
        ON ingested <= snapshot_at OR snapshot_at >= TIMESTAMP '2026-03-01'
    WHERE (coalesce(submitted, ingested) < TIMESTAMP '2019-04-01') IS NOT TRUE
)
GROUP BY snapshot_at, target_table
