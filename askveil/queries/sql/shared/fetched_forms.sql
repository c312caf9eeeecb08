-- Each form snapshot once, with its listed questions and whether it is readable.
SELECT snapshot_id, form_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, fetch_status,
       try_cast(metadata_json AS JSON) AS metadata, json_extract(doc, '$.value[*]') AS items,
       coalesce(
           fetch_status = 200 AND json_type(doc) = 'OBJECT'
           AND coalesce(json_type(doc, '$.value'), 'ARRAY') = 'ARRAY'
           AND len([q FOR q IN items IF json_type(q, '$.id') IS DISTINCT FROM 'VARCHAR']) = 0,
           false) AS is_readable
FROM (SELECT DISTINCT *, try_cast(questions_json AS JSON) AS doc FROM form_snapshots)
