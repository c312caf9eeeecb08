-- Each register request with what it asks for, and its error if it has one.
SELECT request_id, received_at, description, has_phi,
       coalesce(
           nullif(url_decode(replace(regexp_extract(
               regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)id=([^&]+)', 1), '+', ' ')), ''),
           nullif(regexp_extract(
               regexp_replace(regexp_extract(url, '^[^?#]*'), '^(\w+:)?//[^/]*', ''),
               '/r/([\w-]+)', 1), '')
       ) AS form_id,
       CASE WHEN doc IS NULL THEN 'Invalid JSON body'
            WHEN url = '' THEN 'Missing required field: form_url'
            WHEN has_phi IS NULL THEN 'Missing required field: has_phi'
            WHEN form_id IS NULL THEN 'Cannot extract form_id from URL'
       END AS error
FROM (
    SELECT request_id, received_at, doc,
           coalesce(len(json_keys(doc, '$.raw_response')) > 0, false) AS by_position,
           [CASE json_type(e[2]) WHEN 'NULL' THEN ''
                                 WHEN 'BOOLEAN' THEN if(e[2] = 'true', 'True', 'False')
                                 ELSE e[2] ->> '$' END
            FOR e IN list_zip(json_keys(doc, '$.raw_response'), json_extract(doc, '$.raw_response.*'))
            IF e[1] NOT IN ('responder', 'submitDate', 'responseId') AND e[1] NOT LIKE '@%'] AS answers,
           if(by_position, answers, [
               CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
               FOR v IN json_extract(doc, ['$.form_url', '$.description', '$.has_phi'])
           ]) AS texts,
           coalesce(texts[1], '') AS url,
           coalesce(texts[2], '') AS description,
           CASE WHEN by_position OR texts[3] IS NOT NULL
                THEN lower(trim(coalesce(texts[3], 'No'), E' \t\r\n')) IN ('true', 'yes', '1')
                WHEN json_type(doc, '$.has_phi') <> 'NULL'
                THEN (doc ->> 'has_phi') NOT IN ('false', '0', '0.0', '[]', '{}')
           END AS has_phi
    FROM requests
    WHERE request_kind = 'register'
)
