SELECT snapshot_id, (row_number() OVER (PARTITION BY snapshot_id ORDER BY pos))::INT AS line_no,
       workspace_id, 'WARNING' AS log_level,
       format('RBAC VIOLATION in workspace {}: {} ({}) has role ''{}''. {}',
              workspace_id, principal_name, principal_type, assigned_role, reason) AS message
FROM forbidden
UNION ALL
SELECT snapshot_id, violations + 1, workspace_id, if(is_compliant, 'INFO', 'WARNING'),
       if(is_compliant,
          format('RBAC audit PASSED for workspace {} — {} assignments, 0 violations.',
                 workspace_id, total_assignments),
          format('RBAC audit FAILED for workspace {} — {} violation(s) out of {} assignments.',
                 workspace_id, violations, total_assignments))
FROM access_reports
