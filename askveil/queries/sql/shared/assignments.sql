-- The role assignments of readable snapshots.
SELECT audits.* EXCLUDE (items), pos::INT AS pos,
       [if(json_type(v) = 'VARCHAR', v ->> '$', '') FOR v IN json_extract(
           a, ['$.principal.id', '$.principal.displayName', '$.principal.type', '$.role']
       )] AS texts,
       texts[1] AS principal_id, texts[2] AS principal_name, texts[3] AS principal_type,
       texts[4] AS assigned_role
FROM audits, unnest(items) WITH ORDINALITY AS listed(a, pos)
