SELECT target_table || '_raw' AS table_name, count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows, count(*) AS total_rows, count(DISTINCT form_id) AS forms
FROM (
    SELECT target_table, form_id, false AS is_new FROM raw_responses
    UNION ALL
    SELECT target_table, form_id, true FROM judged WHERE status_code = 200
)
GROUP BY ALL
