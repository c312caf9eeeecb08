SELECT form_id, response_id, status_code, (status_code = 200)::BIGINT AS raw_rows,
       raw_table AS table_name, answer_count AS field_count
FROM source_outcomes
ANTI JOIN raw_responses USING (form_id, response_id)
