WITH combinations AS (
    SELECT r.form_id, list((question_id, trait) ORDER BY question_id) AS combination
    FROM raw_responses r
    SEMI JOIN (
        SELECT form_id FROM rules JOIN forms USING (form_id)
        WHERE is_phi_form AND sensitivity = 'quasi_identifier'
    ) USING (form_id)
    LEFT JOIN (
        SELECT row_id, question_id, arg_min(protected_value, pos) AS trait
        FROM stored_fields
        WHERE sensitivity = 'quasi_identifier'
        GROUP BY ALL
    ) USING (row_id)
    GROUP BY r.form_id, row_id
)
SELECT form_id, sum(size)::BIGINT AS responses, count(*) AS classes, min(size) AS smallest_class,
       count(*) FILTER (size = 1) AS unique_responses,
       sum(if(size < 5, size, 0))::BIGINT AS risky_responses
FROM (SELECT form_id, count(*) AS size FROM combinations GROUP BY form_id, combination)
GROUP BY ALL
