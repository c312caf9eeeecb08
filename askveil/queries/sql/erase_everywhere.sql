SELECT store, s.form_id, count(*) AS rows_before, count(e.form_id) AS rows_erased,
       count(*) FILTER (e.form_id IS NULL AND dated < TIMESTAMP '2019-04-01') AS rows_expired,
       rows_before - rows_erased - rows_expired AS rows_kept
FROM (
    SELECT 'raw' AS store, form_id, coalesce(submitted, ingested) AS dated FROM raw_rows
    UNION ALL
    SELECT store, d.form_id, if(r.row_id IS NULL, own_time, coalesce(r.submitted, r.ingested))
    FROM (
        SELECT 'curated' AS store, form_id, raw_row_id, coalesce(submitted, ingested) AS own_time
        FROM shared_rows
        UNION ALL
        SELECT 'encrypted', form_id, raw_row_id, make_timestamp(epoch_us(encrypted_at))
        FROM encrypted_answers
    ) d
    LEFT JOIN raw_rows r ON r.row_id = raw_row_id AND r.form_id = d.form_id
    UNION ALL
    SELECT 'rejected',
           coalesce(if(json_type(named) = 'VARCHAR', named ->> '$', NULL),
                    regexp_extract(payload, '"form_id":"([^"]*)"', 1), ''),
           make_timestamp(epoch_us(received_at))
    FROM (SELECT *, try_cast(payload AS JSON) AS doc,
                 json_extract(doc, '$.*')[-list_position(list_reverse(json_keys(doc)), 'form_id')]
                     AS named
          FROM rejected_deliveries)
) s
LEFT JOIN erased_forms e ON e.form_id = s.form_id
GROUP BY store, s.form_id
