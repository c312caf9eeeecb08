-- Each principal's departments, and whether it is an admin anywhere.
SELECT principal_id, bool_or(assigned_role = 'Admin') AS is_admin,
       list_distinct(list(department)) AS departments
FROM assignments
WHERE is_latest AND principal_id <> ''
  AND assigned_role IN ('Admin', 'Member', 'Contributor', 'Viewer')
GROUP BY ALL
