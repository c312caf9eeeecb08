-- The executions with their form, and without durations that are not finite.
SELECT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at,
                  CASE WHEN isfinite(duration_ms) THEN duration_ms END AS duration_ms),
       coalesce(custom_dimensions['form_id'], '') AS form_id
FROM app_requests
