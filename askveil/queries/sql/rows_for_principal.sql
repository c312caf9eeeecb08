SELECT row_id, pos, form_id, department, field_name, field_value
FROM curated_fields
WHERE EXISTS (
    SELECT * FROM grants
    WHERE principal_id = 'grp-quality-office' AND (is_admin OR list_contains(departments, department))
)
