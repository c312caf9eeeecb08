SELECT form_id, field_name, pattern_name, count(*) AS matching_values,
       count(DISTINCT row_id) AS responses, min(row_id) AS first_row_id
FROM curated_fields, unnest([
    CASE WHEN regexp_matches(field_value, '[A-Za-z0-9]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'email' END,
    CASE WHEN regexp_matches(field_value, '\+\d([ -]?\d){7,}') THEN 'phone' END,
    CASE WHEN regexp_matches(field_value, '(?i)RN-\d{8,}') THEN 'record_number' END
]) AS found(pattern_name)
WHERE pattern_name IS NOT NULL
GROUP BY ALL
