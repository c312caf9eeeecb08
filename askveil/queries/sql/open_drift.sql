SELECT form_id, question_id, change_type, first(field_name ORDER BY age) AS field_name,
       first(new_value ORDER BY age) AS new_value, min(checked_at) AS open_since, count(*) AS checks
FROM (
    SELECT * FROM real_changes
    QUALIFY age = row_number() OVER (PARTITION BY form_id, question_id, change_type ORDER BY age)
)
GROUP BY form_id, question_id, change_type
