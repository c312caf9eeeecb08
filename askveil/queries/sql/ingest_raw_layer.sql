SELECT delivery_id, pos, target_table || '_raw' AS table_name, form_id,
       CASE WHEN response_id <> '' AND response_id NOT LIKE 'raw-%' THEN response_id END AS given_id,
       coalesce(given_id, regexp_replace(
           sha256('delivery:' || delivery_id), '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-4\3-8\4-\5'
       )) AS response_id,
       submitted_at, respondent_email, coalesce(field_name, question_id) AS field_name,
       answer AS field_value
FROM accepted_answers
