-- Each form's current entry.
SELECT *, len([r FOR r IN elements IF r.contains_phi]) > 0 AS is_phi_form
FROM entries
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY form_id)
