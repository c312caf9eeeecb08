-- The valid deliveries with their metadata and ordered answers.
SELECT delivery_id, received_at, given['form_id'] ->> '$' AS form_id, is_passthrough,
       coalesce(nullif(given['response_id'] ->> '$', ''),
                CASE WHEN is_passthrough THEN map_from_entries(body)['responseId'] END,
                '') AS response_id,
       coalesce(if(is_passthrough, map_from_entries(body)['responder'],
                   given['respondent_email'] ->> '$'), '') AS respondent_email,
       coalesce(stated, CASE WHEN is_passthrough THEN received_at END) AS submitted_at,
       CASE WHEN is_passthrough
            THEN [e FOR e IN body IF e.question_id NOT IN ('responder', 'submitDate', 'responseId')
                                     AND e.question_id NOT LIKE '@%']
            ELSE [{question_id: a ->> 'question_id', answer: a ->> 'answer'} FOR a IN listed]
       END AS answers
FROM (
    SELECT *, json_keys(given['raw_response']) AS names,
           [CASE json_type(v) WHEN 'NULL' THEN ''
                              WHEN 'BOOLEAN' THEN if(v = 'true', 'True', 'False')
                              ELSE v ->> '$' END
            FOR v IN json_extract(given['raw_response'], '$.*')] AS texts,
           coalesce(len(names) > 0 AND len(listed) = 0, false) AS is_passthrough,
           [{question_id: k, answer: texts[-list_position(list_reverse(names), k)]}
            FOR k, i IN names IF list_position(names, k) = i] AS body
    FROM verdicts
    WHERE error_count = 0
)
