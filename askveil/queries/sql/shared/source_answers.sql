-- Each of the form service's responses once, with its answers in order.
SELECT form_id, response_id, make_timestamp(epoch_us(submitted_at)) AS submitted_at,
       coalesce(json_type(doc) IN ('OBJECT', 'NULL'), false) AS is_valid,
       coalesce([
           CASE json_type(e[2]) WHEN 'NULL' THEN ''
                                WHEN 'BOOLEAN' THEN if(e[2] = 'true', 'True', 'False')
                                ELSE e[2] ->> '$' END
           FOR e IN list_zip(json_keys(doc), json_extract(doc, '$.*'))
           IF e[1] NOT IN ('responder', 'submitDate', 'responseId') AND e[1] NOT LIKE '@%'
       ], []) AS answers,
       [k FOR k IN json_keys(doc)
        IF k NOT IN ('responder', 'submitDate', 'responseId') AND k NOT LIKE '@%'] AS question_ids
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM source_responses)
