SELECT snapshot_id, coalesce(pos, 0) AS pos, form_id, fetch_status, is_readable,
       if(json_type(metadata, '$.title') = 'VARCHAR', metadata ->> 'title', '') AS form_title,
       if(json_type(metadata, '$.description') = 'VARCHAR', metadata ->> 'description', '')
           AS form_description,
       question_id, title, question_type
FROM fetched_forms
LEFT JOIN listed_questions USING (snapshot_id, form_id)
