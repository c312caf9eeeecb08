SELECT request_id,
       CASE WHEN error IS NULL THEN form_id END AS form_id,
       CASE WHEN error IS NULL THEN description END AS description,
       CASE WHEN error IS NULL THEN has_phi END AS has_phi,
       error
FROM registrations
