-- The stored and the newly refused payloads, each with the form that it claims.
SELECT source, source_id, make_timestamp(epoch_us(received_at)) AS dated,
       coalesce(if(json_type(named) = 'VARCHAR', named ->> '$', NULL),
                regexp_extract(payload, '"form_id":"([^"]*)"', 1), '') AS form_id
FROM (
    SELECT *, try_cast(payload AS JSON) AS doc,
           json_extract(doc, '$.*')[-list_position(list_reverse(json_keys(doc)), 'form_id')] AS named
    FROM (
        SELECT 'stored' AS source, rejection_id AS source_id, received_at, payload
        FROM rejected_deliveries
        UNION
        SELECT 'delivered', delivery_id, received_at, payload
        FROM deliveries
        SEMI JOIN (SELECT delivery_id FROM judged WHERE status_code <> 200) USING (delivery_id)
    )
)
