SELECT target_table, count(DISTINCT entry_no) AS entries_removed, count(DISTINCT form_id) AS forms,
       count(DISTINCT flow_no) AS flows_to_delete,
       target_table || '_raw' AS raw_table, target_table || '_curated' AS curated_table,
       (SELECT count(*) FROM raw_responses s WHERE s.target_table = e.target_table) AS stored_rows
FROM form_registry e
LEFT JOIN deployed_flows ON display_name = 'Intake - ' || form_name
GROUP BY target_table
