SELECT form_id, question_id, r.field_name, r.data_type, count(row_id) AS checked_values,
       count(row_id) FILTER (if(r.data_type = 'integer', n IS NULL, d IS NULL)) AS mismatches,
       mismatches / nullif(checked_values, 0) AS mismatch_share
FROM rules r
LEFT JOIN (SELECT * FROM typed_fields WHERE trimmed <> '') USING (form_id, question_id)
WHERE r.data_type IN ('integer', 'date')
GROUP BY 1, 2, 3, 4
