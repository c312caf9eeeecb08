-- The privileged assignments of anyone but the service and the admin group.
SELECT *, format('Principal ''{}'' has ''{}'' role but is not in the allowed group ''IT-Admins''',
                 principal_name, assigned_role) AS reason
FROM assignments
WHERE assigned_role IN ('Admin', 'Member', 'Contributor') AND principal_name <> 'IT-Admins'
  AND principal_id IS DISTINCT FROM nullif(service_principal_id, '')
