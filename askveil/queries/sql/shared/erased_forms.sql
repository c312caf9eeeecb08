-- The forms that an erase request names.
SELECT DISTINCT form_id
FROM requests
WHERE request_kind = 'erase' AND form_id IS NOT NULL
