SELECT first_snapshot_id, principal_id, workspace_id, first_seen, last_seen, length AS audits,
       fetched_at AS resolved_at
FROM (
    SELECT workspace_id, principal_id, arg_min(snapshot_id, audit_no) AS first_snapshot_id,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS length,
           max(audit_no) + 1 AS audit_no
    FROM (
        SELECT DISTINCT workspace_id, principal_id, snapshot_id, fetched_at, audit_no,
               audit_no - dense_rank() OVER (PARTITION BY workspace_id, principal_id ORDER BY audit_no)
                   AS span
        FROM forbidden
    )
    GROUP BY workspace_id, principal_id, span
)
LEFT JOIN audits USING (workspace_id, audit_no)
