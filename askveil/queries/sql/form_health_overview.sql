SELECT form_id, status, stored_rows, accepted, rejected,
       rejected / nullif(accepted + rejected, 0) AS error_rate, error_rate < 0.02 AS meets_target,
       open_changes, last_execution
FROM (
    SELECT form_id, status,
           (SELECT count(*) FROM raw_responses WHERE form_id = f.form_id) AS stored_rows,
           (SELECT count(*) FROM judged WHERE form_id = f.form_id AND status_code = 200) AS accepted,
           (SELECT count(*) FROM judged WHERE form_id = f.form_id AND status_code <> 200) AS rejected,
           (SELECT arg_max(added + removed + renamed, (checked_at, snapshot_id))
            FROM drift_reports WHERE form_id = f.form_id) AS open_changes,
           (SELECT max(logged_at) FROM executions WHERE form_id = f.form_id) AS last_execution
    FROM forms f
)
