SELECT snapshot_id, workspace_id, department, fetched_at, pos, principal_id, principal_name,
       principal_type, assigned_role
FROM assignments
