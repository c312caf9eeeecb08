-- Each rule with the method that the guided policy applies to it.
SELECT *, CASE WHEN deid_method IN ('hash', 'redact', 'generalize', 'encrypt', 'mask', 'remove')
                   THEN deid_method
               WHEN NOT is_sensitive THEN 'none'
               WHEN deid_method <> '' OR sensitivity = 'non_sensitive' THEN 'redact'
               WHEN sensitivity = 'quasi_identifier' THEN if(need_aggregates, 'generalize', 'redact')
               WHEN link_records THEN 'hash'
               WHEN need_original THEN 'encrypt'
               ELSE 'redact'
          END AS method
FROM rules
