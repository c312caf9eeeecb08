SELECT principal_id, is_admin, len(departments) AS departments,
       if(is_admin, (SELECT count(*) FROM raw_responses), 0) AS raw_rows,
       (SELECT coalesce(sum(stored), 0)::BIGINT
        FROM (SELECT department, count(*) AS stored
              FROM raw_responses JOIN forms USING (form_id) WHERE is_phi_form GROUP BY ALL)
        WHERE g.is_admin OR list_contains(g.departments, department)) AS curated_rows
FROM grants g
