SELECT row_id, response_id, submitted AS submitted_at,
       texts['record_number'] AS record_number, texts['full_name'] AS full_name,
       texts['contact_email'] AS contact_email, texts['birth_date'] AS birth_date,
       texts['age_years'] AS age_years,
       numbers['overall_rating'] AS overall_rating, numbers['recommend_score'] AS recommend_score,
       numbers['parking_rating'] AS parking_rating, numbers['wait_minutes'] AS wait_minutes,
       texts['would_return'] AS would_return,
       try_cast(regexp_extract(trim(texts['follow_up_date'], E' \t\r\n'), '^\d{4}-\d\d-\d\d') AS DATE)
           AS follow_up_date,
       texts['ideas'] AS ideas
FROM raw_rows
LEFT JOIN (
    SELECT row_id, map_from_entries(list((field_name, protected_value))) AS texts,
           map_from_entries(list((field_name, protected_number))) AS numbers
    FROM classified_fields
    WHERE is_first
    GROUP BY ALL
) USING (row_id)
WHERE form_id = 'visit-feedback-main'
