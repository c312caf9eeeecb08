SELECT snapshot_id, pos, workspace_id, principal_id, principal_name, principal_type, assigned_role,
       reason
FROM forbidden
