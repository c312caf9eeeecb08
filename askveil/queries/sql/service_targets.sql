SELECT 'stored_in_time' AS metric, sum(within_target) / sum(responses) AS measured, '= 1' AS target,
       measured = 1 AS is_met
FROM ingest_latency
UNION ALL
SELECT 'captured_correctly', 1 - sum(missing + altered) / sum(source_count) AS m, '= 1', m = 1
FROM reconcile_responses
UNION ALL
SELECT 'responses_lost', sum(missing) / sum(source_count) AS m, '= 0', m = 0
FROM reconcile_responses
UNION ALL
SELECT 'sensitive_values_protected',
       1 - sum(leaked_values + clear_addresses) / nullif(sum(sensitive_values + clear_addresses), 0)
           AS m,
       '= 1', m = 1
FROM audit_phi_leaks
UNION ALL
SELECT 'addresses_shared', sum(clear_addresses) / sum(curated_rows) AS m, '= 0', m = 0
FROM audit_phi_leaks
UNION ALL
SELECT 'uptime', avg(coalesce(uptime, 0)) AS m, '> 0.99', m > 0.99
FROM service_uptime
UNION ALL
SELECT 'error_rate', avg((status_code <> 200)::INT) AS m, '< 0.02', m < 0.02
FROM judged
