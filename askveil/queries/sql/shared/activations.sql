-- Each activate request with its reply and the entry that it concerns.
SELECT request_id, form_id, entry_no, unconfigured,
       unnest(CASE
           WHEN doc IS NULL THEN {status_code: 400, message: 'Invalid JSON body'}
           WHEN form_id IS NULL THEN (400, 'Missing required field: form_id')
           WHEN entry_no IS NULL THEN (404, format('Form ''{}'' not found in registry', form_id))
           WHEN status = 'active' THEN (200, 'already active')
           WHEN status = 'inactive' THEN (400, 'cannot activate an inactive form')
           WHEN len(unconfigured) > 0 THEN (400, 'PHI fields missing deid_method configuration')
           WHEN NOT is_first THEN (200, 'already active')
           ELSE (200, 'Form activated successfully')
       END)
FROM (
    SELECT *, request_id = min(request_id) OVER (PARTITION BY form_id) AS is_first
    FROM requests
    WHERE request_kind = 'activate'
)
LEFT JOIN (
    SELECT form_id, entry_no, status,
           [r.field_name FOR r IN elements IF r.contains_phi AND coalesce(r.deid_method, '') = '']
               AS unconfigured
    FROM entries
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY form_id)
) USING (form_id)
