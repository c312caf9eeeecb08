SELECT snapshot_id, form_id, form_name, checked_at, count(*)::INT AS change_count,
       string_agg(
           CASE change_type
               WHEN 'added' THEN format('  + ADDED   question ''{}'': ''{}''', question_id, new_value)
               WHEN 'removed' THEN format('  - REMOVED question ''{}'': ''{}''', question_id, old_value)
               ELSE format('  ~ RENAMED question ''{}'': ''{}'' -> ''{}''',
                           question_id, old_value, new_value)
           END,
           chr(10) ORDER BY list_position(['added', 'removed', 'renamed'], change_type), place
       ) AS summary
FROM changes
JOIN drift_reports USING (snapshot_id, form_id)
GROUP BY ALL
