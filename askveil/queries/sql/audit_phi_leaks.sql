SELECT form_id, count(DISTINCT row_id) AS curated_rows,
       count(*) FILTER (is_sensitive AND value <> '') AS sensitive_values,
       count(*) FILTER (is_sensitive AND value <> '' AND field_value = value) AS leaked_values,
       count(*) FILTER (pos > 0 AND field_name IS NULL) AS unclassified_shared,
       count(DISTINCT row_id) FILTER (respondent_email LIKE '%@%') AS clear_addresses,
       leaked_values + unclassified_shared + clear_addresses = 0 AS is_clean
FROM curated_fields
GROUP BY form_id
