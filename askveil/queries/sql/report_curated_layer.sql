SELECT form_id, period, stored_name AS field_name, any_value(responses) AS responses,
       coalesce(sum(times) FILTER (value <> ''), 0)::BIGINT AS answers,
       count(*) FILTER (value <> '') AS distinct_answers,
       first(value ORDER BY times DESC, value) FILTER (value <> '') AS top_answer,
       coalesce(max(times) FILTER (value <> ''), 0) AS top_count,
       coalesce(sum(times) FILTER (n IS NOT NULL), 0)::BIGINT AS ratings,
       sum(n * times) / nullif(ratings, 0) AS mean_rating
FROM (
    SELECT form_id, period, responses, stored_name, value, count(*) AS times,
           try_cast(regexp_extract(trim(value, E' \t\r\n'), '^[+-]?\d{1,18}$') AS HUGEINT) AS n
    FROM (
        SELECT form_id, period, responses, unnest(fields, recursive := true)
        FROM (SELECT *, count(*) OVER (PARTITION BY form_id, period) AS responses
              FROM shared_rows, unnest(['all', strftime(submitted, '%Y-%m')]) AS periods(period)
              WHERE period IS NOT NULL)
    )
    GROUP BY form_id, period, responses, stored_name, value
)
GROUP BY form_id, period, stored_name
