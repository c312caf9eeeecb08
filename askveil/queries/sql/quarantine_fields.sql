SELECT delivery_id, pos, form_id, question_id,
       format('Unregistered field ''{}'' in form ''{}'' — included in raw layer, excluded from curated',
              question_id, form_id) AS warning
FROM accepted_answers
WHERE field_name IS NULL
