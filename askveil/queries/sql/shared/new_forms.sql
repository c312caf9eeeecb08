-- The entries that the register requests add.
SELECT request_id, form_id,
       coalesce(nullif(left(trim(description, E' \t\r\n'), 50), ''), left(form_id, 40)) AS form_name,
       coalesce(nullif(trim(regexp_replace(lower(form_name), '[^a-z0-9]+', '_', 'g'), '_'), ''),
                'unnamed_form') AS target_table,
       if(has_phi, 'pending_review', 'active') AS status
FROM registrations
ANTI JOIN form_registry USING (form_id)
WHERE error IS NULL
QUALIFY request_id = min(request_id) OVER (PARTITION BY form_id)
