SELECT age_band, count(*) AS responses, count(rating) AS ratings, avg(rating) AS mean_rating
FROM (
    SELECT arg_min(protected_value, pos) FILTER (method = 'generalize' AND field_type = 'age')
               AS age_band,
           arg_min(protected_value, pos) FILTER (field_name = 'overall_rating') AS score,
           try_cast(regexp_extract(trim(score, E' \t\r\n'), '^[+-]?\d{1,18}$') AS BIGINT) AS rating
    FROM accepted_answers
    GROUP BY delivery_id
)
WHERE age_band IS NOT NULL
GROUP BY ALL
