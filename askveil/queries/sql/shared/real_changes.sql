-- The changes that the registry does not already record, with how many checks ago each was seen.
SELECT c.*, checked_at, age
FROM changes c
JOIN (SELECT snapshot_id, checked_at,
             row_number() OVER (PARTITION BY form_id ORDER BY checked_at DESC, snapshot_id DESC) AS age
      FROM drift_reports) USING (snapshot_id)
LEFT JOIN rules r ON r.form_id = c.form_id AND r.question_id = c.question_id AND place > 0
WHERE NOT wording_known AND NOT (change_type = 'removed' AND coalesce(deprecated, false))
