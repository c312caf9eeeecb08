SELECT row_id, form_id, response_id, submitted AS submitted_at
FROM classified_fields
WHERE submitted >= TIMESTAMP '2023-01-01' AND submitted < TIMESTAMP '2026-01-01'
GROUP BY ALL
HAVING bool_or(field_name = 'would_return' AND protected_value IN ('No', 'Maybe'))
   AND bool_or(field_name = 'overall_rating' AND protected_value IN ('1', '2', '3', '4'))
