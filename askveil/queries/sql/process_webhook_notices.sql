SELECT notice_id, pos, form_id, response_id,
       CASE WHEN status_code = 200 THEN 'stored' WHEN status_code <> 200 THEN 'failed'
            ELSE 'not_found' END AS outcome,
       status_code, raw_table, answer_count
FROM (
    SELECT DISTINCT notice_id, pos::INT AS pos, form_id, item.resource_data.response_id
    FROM webhook_notices, unnest(entries) WITH ORDINALITY AS listed(item, pos)
)
LEFT JOIN source_outcomes USING (form_id, response_id)
