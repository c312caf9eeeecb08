-- The questions of readable snapshots as they are listed, repeated ids included.
SELECT snapshot_id, form_id, pos::INT AS pos, q ->> 'id' AS question_id,
       if(json_type(q, '$.title') = 'VARCHAR', q ->> 'title', '') AS title,
       if(json_type(q, '$.type') = 'VARCHAR', q ->> 'type', '') AS question_type
FROM fetched_forms, unnest(items) WITH ORDINALITY AS listed(q, pos)
WHERE is_readable
