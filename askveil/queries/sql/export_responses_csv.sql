SELECT row_id, pos, form_id, submitted::DATE AS submitted_date, field_name,
       protected_value AS field_value
FROM classified_fields
