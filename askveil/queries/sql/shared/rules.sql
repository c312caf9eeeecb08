-- One rule per form and question: the last given, at the place of the first.
SELECT form_id, min(place) OVER same_question AS rule_pos, unnest(r),
       coalesce(r.contains_phi OR r.sensitivity IN ('direct_identifier', 'quasi_identifier'), false)
           AS is_sensitive
FROM forms, unnest(elements) WITH ORDINALITY AS listed(r, place)
WINDOW same_question AS (PARTITION BY form_id, r.question_id)
QUALIFY place = max(place) OVER same_question
