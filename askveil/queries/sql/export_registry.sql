SELECT dense_rank() OVER (ORDER BY entry_no) AS entry_pos, coalesce(place, 0)::INT AS pos,
       form_id, form_name, target_table, status, r.question_id, r.field_name,
       CASE WHEN place > 0 THEN coalesce(r.contains_phi, false) END AS contains_phi,
       r.deid_method, r.field_type
FROM entries
LEFT JOIN unnest(elements) WITH ORDINALITY AS listed(r, place) ON true
