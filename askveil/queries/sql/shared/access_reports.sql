-- One report per readable role snapshot.
SELECT a.snapshot_id, a.workspace_id, a.fetched_at AS checked_at,
       len(a.items)::INT AS total_assignments, count(f.pos)::INT AS violations,
       count(f.pos) = 0 AS is_compliant
FROM audits a
LEFT JOIN forbidden f USING (snapshot_id)
GROUP BY ALL
