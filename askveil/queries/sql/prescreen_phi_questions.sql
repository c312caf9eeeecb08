SELECT form_id, question_id, label, title, sensitivity
FROM live_questions
SEMI JOIN (
    SELECT arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
    FROM fetched_forms
    SEMI JOIN form_registry USING (form_id)
    WHERE is_readable
    GROUP BY form_id
) USING (snapshot_id)
ANTI JOIN rules USING (form_id, question_id)
JOIN (VALUES
    ('name', 'direct_identifier', 'name'),
    ('mrn', 'direct_identifier', 'mrn'),
    ('phone', 'direct_identifier', 'phone'),
    ('ssn', 'direct_identifier', 'ssn'),
    ('email', 'direct_identifier', 'email|e-mail'),
    ('dob', 'quasi_identifier', 'dob|date of birth'),
    ('postal', 'quasi_identifier', 'postal code|postcode'),
    ('admission', 'quasi_identifier', 'admission date')
) AS hints(label, sensitivity, keywords) ON regexp_matches(
    translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '(^|[^a-z0-9])(' || keywords || ')($|[^a-z0-9])')
