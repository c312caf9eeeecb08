-- Each envelope with its number of faults, which is null if the payload is not JSON.
SELECT *,
       CASE WHEN root_type <> 'OBJECT' THEN 1 WHEN root_type = 'OBJECT' THEN
           (json_type(given['form_id']) IS DISTINCT FROM 'VARCHAR')::INT
           + (coalesce(json_type(given['response_id']), 'VARCHAR') <> 'VARCHAR')::INT
           + (coalesce(json_type(given['respondent_email']), 'VARCHAR') <> 'VARCHAR')::INT
           + (coalesce(json_type(given['submitted_at']), 'NULL') <> 'NULL' AND stated IS NULL)::INT
           + (coalesce(json_type(given['raw_response']), 'NULL') NOT IN ('NULL', 'OBJECT'))::INT
           + (coalesce(json_type(given['answers']), 'ARRAY') <> 'ARRAY')::INT
           + coalesce(list_sum([
                 CASE WHEN json_type(a) <> 'OBJECT' THEN 1 ELSE len([
                     k FOR k IN ['question_id', 'question', 'answer']
                     IF json_type(a, '$.' || k) IS DISTINCT FROM 'VARCHAR'
                 ]) END
                 FOR a IN listed
             ]), 0)
       END::INT AS error_count
FROM (
    SELECT *, coalesce(json_extract(given['answers'], '$[*]'), []) AS listed,
           given['submitted_at'] ->> '$' AS time_text,
           CASE WHEN json_type(given['submitted_at']) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN make_timestamp((time_text::DECIMAL(24, 6) * 1000000)::BIGINT)
                WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN make_timestamp(epoch_us(try_cast(
                    regexp_replace(time_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
           END AS stated
    FROM envelopes
)
