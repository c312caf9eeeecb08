SELECT form_id, status, question_id, field_name, finding
FROM (
    SELECT *, NOT coalesce(contains_phi AND deid_method IN ('hash', 'redact', 'generalize'), false)
                  AS is_clear,
           deid_method IN ('hash', 'redact', 'generalize', 'encrypt', 'mask', 'remove') AS is_known,
           row_number() OVER (PARTITION BY form_id, field_name ORDER BY rule_pos) AS name_use
    FROM rules
    JOIN forms USING (form_id)
), unnest([
    CASE WHEN contains_phi AND coalesce(deid_method, '') = '' THEN 'method_missing' END,
    CASE WHEN NOT is_known AND deid_method NOT IN ('', 'none') THEN 'method_unknown' END,
    CASE WHEN is_known AND is_clear THEN 'method_not_applied' END,
    CASE WHEN is_sensitive AND is_clear THEN 'sensitive_in_clear' END,
    CASE WHEN name_use > 1 THEN 'field_name_reused' END
]) AS found(finding)
WHERE finding IS NOT NULL
