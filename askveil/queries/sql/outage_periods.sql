SELECT min(window_start) AS outage_start, max(window_start) + INTERVAL 5 MINUTE AS outage_end,
       sum(runs)::BIGINT AS executions, sum(errors)::BIGINT AS server_errors,
       len(list_distinct(flatten(list(form_ids)))) AS forms_affected
FROM (
    SELECT *, epoch(window_start) / 300 - row_number() OVER (ORDER BY window_start) AS outage
    FROM down_windows
)
GROUP BY outage
