SELECT form_id, count(*) AS responses, count(DISTINCT response_id) AS distinct_responses,
       (SELECT count(DISTINCT protected_value) FROM stored_fields
        WHERE form_id = r.form_id AND field_name = 'record_number' AND method = 'hash' AND value <> '')
           AS subjects
FROM raw_responses r
GROUP BY form_id
