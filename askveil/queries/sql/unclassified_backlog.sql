SELECT form_id, stored_name AS field_name,
       form_id IN (SELECT form_id FROM form_registry) AS is_registered,
       count(*) AS held_answers, count(*) FILTER (value <> '') AS filled_answers,
       count(DISTINCT row_id) AS responses,
       min(ingested) AS first_ingested, max(ingested) AS last_ingested
FROM stored_fields
WHERE question_id IS NULL
GROUP BY form_id, stored_name
