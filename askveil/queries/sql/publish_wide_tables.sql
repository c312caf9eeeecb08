SELECT target_table, field_name, table_rows, count(*) AS filled_cells,
       count(DISTINCT protected_value) AS distinct_values
FROM classified_fields
JOIN (
    SELECT r.target_table, count(*) AS table_rows
    FROM raw_responses r
    SEMI JOIN form_registry USING (form_id)
    GROUP BY ALL
) USING (target_table)
WHERE is_first AND regexp_full_match(field_name, '[a-z][a-z0-9_]*')
GROUP BY ALL
