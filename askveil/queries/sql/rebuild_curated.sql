SELECT row_id, pos, target_table || '_curated' AS table_name, form_id, response_id, respondent_email,
       submitted AS submitted_at, field_name, field_value
FROM curated_fields
