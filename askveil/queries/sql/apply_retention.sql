SELECT target_table, count(*) AS rows_before, count(*) FILTER (is_erased) AS rows_erased,
       count(*) FILTER (NOT is_erased AND coalesce(submitted, ingested) < TIMESTAMP '2019-04-01')
           AS rows_expired,
       rows_before - rows_erased - rows_expired AS rows_kept
FROM (
    SELECT *, EXISTS (SELECT * FROM requests WHERE request_kind = 'erase' AND form_id = r.form_id)
                  AS is_erased
    FROM raw_rows r
)
GROUP BY target_table
