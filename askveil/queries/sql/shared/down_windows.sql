-- The five-minute windows in which most executions were server errors.
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, count(*) AS runs,
       count(*) FILTER (result_code LIKE '5%') AS errors,
       list(form_id) FILTER (result_code LIKE '5%' AND form_id <> '') AS form_ids
FROM executions
GROUP BY 1
HAVING 2 * errors > runs
