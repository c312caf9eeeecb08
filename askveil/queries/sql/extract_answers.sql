SELECT delivery_id, pos::INT AS pos, form_id, item.question_id, item.answer
FROM submissions, unnest(answers) WITH ORDINALITY AS listed(item, pos)
