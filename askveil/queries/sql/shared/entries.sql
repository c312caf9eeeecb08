-- Every registry entry, with its status filled in and only its usable elements.
SELECT * EXCLUDE (field_rules) REPLACE (coalesce(status, 'active') AS status),
       [r FOR r IN field_rules IF r.question_id IS NOT NULL AND r.field_name IS NOT NULL] AS elements
FROM form_registry
