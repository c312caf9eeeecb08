SELECT entry_no, row_number() OVER (ORDER BY entry_no) AS list_no, form_name,
       if(length(form_id) > 30, left(form_id, 30) || '...', form_id) AS short_id,
       target_table, status, len(elements)::INT AS field_count,
       if(flow_no IS NULL, 'Not deployed', flow_state) AS flow_state
FROM entries
LEFT JOIN (
    SELECT * FROM deployed_flows QUALIFY flow_no = max(flow_no) OVER (PARTITION BY display_name)
) ON display_name = 'Intake - ' || form_name
