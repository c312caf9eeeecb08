-- Each admin request with its body, if that is a JSON object, and the form that it names.
SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, request_kind,
       CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc,
       CASE WHEN json_type(doc, '$.form_id') = 'VARCHAR' THEN nullif(doc ->> 'form_id', '') END
           AS form_id
FROM admin_requests
