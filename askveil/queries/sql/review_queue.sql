SELECT form_id, form_name, owner_email, coalesce(rule_count, 0)::INT AS rule_count,
       coalesce(unconfigured, 0)::INT AS unconfigured_rules,
       coalesce(blocked, 0) AS blocked_deliveries, first_blocked_at,
       (DATE '2026-04-01' - created_date)::INT AS days_waiting
FROM forms
LEFT JOIN (
    SELECT form_id, count(*) AS rule_count,
           count(*) FILTER (contains_phi AND coalesce(deid_method, '') = '') AS unconfigured
    FROM rules
    GROUP BY ALL
) USING (form_id)
LEFT JOIN (
    SELECT form_id, count(*) AS blocked, min(received_at) AS first_blocked_at
    FROM judged
    WHERE status_code = 403
    GROUP BY ALL
) USING (form_id)
WHERE status = 'pending_review'
