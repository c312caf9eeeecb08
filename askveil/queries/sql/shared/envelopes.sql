-- Each delivery once, with its payload's keys as a map in which the last of a repeated key counts.
SELECT delivery_id, make_timestamp(epoch_us(received_at)) AS received_at, json_type(doc) AS root_type,
       map_from_entries([
           (k, json_extract(doc, '$.*')[-list_position(list_reverse(json_keys(doc)), k)])
           FOR k IN list_distinct(json_keys(doc))
       ]) AS given
FROM (SELECT DISTINCT delivery_id, received_at, try_cast(payload AS JSON) AS doc FROM deliveries)
