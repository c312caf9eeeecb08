-- Every form's rules after the edits. Added rules sort after all others.
SELECT form_id, question_id,
       unnest(coalesce(settings, {field_name: field_name, contains_phi: coalesce(contains_phi, false),
                                  deid_method: deid_method, field_type: field_type})),
       retired_on IS NOT NULL OR (settings IS NULL AND coalesce(r.deprecated, false)) AS deprecated,
       CASE WHEN settings IS NULL AND (r.deprecated OR retired_on IS NULL) THEN r.deprecated_date
            ELSE retired_on END AS deprecated_date,
       coalesce(edits, 0)::INT AS edits_applied,
       [(rule_pos IS NULL)::INT, coalesce(rule_pos, first_edit)] AS place
FROM rules r
FULL JOIN (
    SELECT form_id, question_id, count(*) AS edits, min(request_id) AS first_edit,
           arg_max(settings, request_id) FILTER (action = 'upsert') AS settings,
           arg_min(day, request_id) FILTER (NOT upsert_follows) AS retired_on
    FROM (
        SELECT *, bool_or(action = 'upsert')
                      OVER (PARTITION BY form_id, question_id ORDER BY request_id DESC) AS upsert_follows
        FROM applied_edits
    )
    GROUP BY ALL
) USING (form_id, question_id)
