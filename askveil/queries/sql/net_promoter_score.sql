SELECT coalesce(department, '') AS department, date_trunc('quarter', submitted)::DATE AS quarter_start,
       count(*) FILTER (protected_number IN (9, 10)) AS promoters,
       count(*) FILTER (protected_number IN (7, 8)) AS passives,
       count(*) FILTER (protected_number < 7) AS detractors,
       100 * (promoters - detractors) / count(*) AS nps
FROM classified_fields
JOIN forms USING (form_id)
WHERE field_name = 'recommend_score' AND is_first AND protected_number BETWEEN 0 AND 10
  AND submitted IS NOT NULL
GROUP BY 1, 2
