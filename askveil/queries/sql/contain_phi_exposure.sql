WITH exposed_fields AS (
    SELECT curated_id, count(*) AS n
    FROM (SELECT curated_id, form_id, raw_row_id, unnest(fields, recursive := true)
          FROM shared_rows) s
    LEFT JOIN (
        SELECT form_id, stored_name, question_id
        FROM rules, unnest([field_name, question_id]) WITH ORDINALITY AS known(stored_name, way)
        QUALIFY row_number() OVER (PARTITION BY form_id, stored_name ORDER BY way, rule_pos DESC) = 1
    ) r ON r.form_id = s.form_id AND r.stored_name = s.stored_name
    LEFT JOIN (
        SELECT DISTINCT row_id, form_id, question_id, value
        FROM classified_fields WHERE is_sensitive AND value <> ''
    ) o ON o.row_id = raw_row_id AND o.form_id = s.form_id
        AND o.question_id = r.question_id AND o.value = s.value
    WHERE r.question_id IS NULL OR o.row_id IS NOT NULL
    GROUP BY curated_id
), exposed AS (
    SELECT c.form_id, c.ingested, coalesce(n, 0) AS n,
           contains(c.respondent_email, '@') AS shows_address,
           translate(trim(coalesce(r.respondent_email, c.respondent_email), E' \t\r\n'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
           if(contains(address, '@'), address, '') AS respondent
    FROM shared_rows c
    LEFT JOIN exposed_fields e USING (curated_id)
    LEFT JOIN raw_responses r ON r.row_id = raw_row_id AND r.form_id = c.form_id
    WHERE e.n > 0 OR shows_address
), audience AS (
    SELECT respondent, count(DISTINCT principal_id) AS principals
    FROM (SELECT DISTINCT respondent, department FROM exposed JOIN forms USING (form_id))
    JOIN (SELECT principal_id, unnest(departments) AS department FROM grants WHERE NOT is_admin)
        USING (department)
    GROUP BY respondent
)
SELECT respondent, count(*) AS withdrawn, count(DISTINCT form_id) AS forms,
       sum(n)::BIGINT AS exposed_fields, count(*) FILTER (shows_address) AS clear_addresses,
       min(ingested) AS first_exposed, coalesce(any_value(principals), 0) AS readers
FROM exposed
LEFT JOIN audience USING (respondent)
GROUP BY respondent
