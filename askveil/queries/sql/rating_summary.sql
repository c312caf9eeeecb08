SELECT form_id, coalesce(split_value, '') AS split_value, count(*) AS responses,
       count(protected_number) AS ratings, avg(protected_number) AS mean_rating
FROM classified_fields
LEFT JOIN (
    SELECT row_id, protected_value AS split_value
    FROM classified_fields
    WHERE field_name = 'would_return' AND is_first
) USING (row_id)
WHERE field_name = 'overall_rating' AND is_first
GROUP BY 1, 2
