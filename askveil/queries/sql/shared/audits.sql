-- Each readable role snapshot once, numbered within its workspace.
SELECT snapshot_id, workspace_id, department, service_principal_id,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at, json_extract(doc, '$.value[*]') AS items,
       row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at, snapshot_id) AS audit_no,
       audit_no = count(*) OVER (PARTITION BY workspace_id) AS is_latest
FROM (SELECT DISTINCT *, try_cast(assignments_json AS JSON) AS doc FROM role_snapshots)
WHERE fetch_status = 200 AND json_type(doc) = 'OBJECT'
  AND coalesce(json_type(doc, '$.value'), 'ARRAY') = 'ARRAY'
  AND len([a FOR a IN items IF json_type(a) <> 'OBJECT']) = 0
