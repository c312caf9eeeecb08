SELECT form_id, question_id, level AS sensitivity,
       CASE WHEN level = 'non_sensitive' THEN 'none'
            WHEN level = 'direct_identifier' AND link_records THEN 'hash'
            WHEN level = 'direct_identifier' AND need_original THEN 'encrypt'
            WHEN level = 'quasi_identifier' AND need_aggregates THEN 'generalize'
            ELSE 'redact'
       END AS suggested_method,
       coalesce(nullif(deid_method, ''), suggested_method) AS resolved_method,
       coalesce(deid_method, '') = '' AS was_filled
FROM (
    SELECT *, CASE WHEN sensitivity IN ('direct_identifier', 'quasi_identifier', 'non_sensitive')
                   THEN sensitivity WHEN contains_phi THEN 'direct_identifier' ELSE 'non_sensitive'
              END AS level
    FROM rules
)
