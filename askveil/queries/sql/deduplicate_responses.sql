SELECT form_id, response_id, row_id, target_table,
       count(*) OVER (PARTITION BY form_id, response_id) AS copies
FROM raw_rows
QUALIFY row_number() OVER (PARTITION BY form_id, response_id ORDER BY ingested NULLS LAST, row_id) = 1
