-- One report per snapshot of a registered form that is readable or was deleted.
SELECT snapshot_id, form_id, form_name, fetched_at AS checked_at,
       (count(*) FILTER (change_type = 'added'))::INT AS added,
       (count(*) FILTER (change_type = 'removed'))::INT AS removed,
       (count(*) FILTER (change_type = 'renamed'))::INT AS renamed,
       count(change_type) > 0 AS has_changes
FROM fetched_forms
JOIN forms USING (form_id)
LEFT JOIN changes USING (snapshot_id, form_id)
WHERE is_readable OR fetch_status = 404
GROUP BY ALL
