SELECT form_id, field_name, protected_value AS answer, count(*) AS answer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY form_id, field_name) AS answer_share
FROM classified_fields
GROUP BY 1, 2, 3
