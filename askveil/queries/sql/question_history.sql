WITH pairs AS (
    SELECT snapshot_id, form_id,
           lag(snapshot_id) OVER (PARTITION BY form_id ORDER BY fetched_at, snapshot_id)
               AS previous_snapshot_id
    FROM fetched_forms
    WHERE is_readable
    QUALIFY previous_snapshot_id IS NOT NULL
), earlier AS (
    SELECT p.*, question_id, title AS old_title, question_type AS old_type
    FROM pairs p JOIN live_questions q ON q.snapshot_id = p.previous_snapshot_id
), later AS (
    SELECT p.*, question_id, title AS new_title, question_type AS new_type
    FROM pairs p JOIN live_questions q ON q.snapshot_id = p.snapshot_id
)
SELECT snapshot_id, question_id, form_id, previous_snapshot_id,
       CASE WHEN old_title IS NULL THEN 'added' WHEN new_title IS NULL THEN 'removed'
            WHEN old_type <> new_type THEN 'retyped' WHEN old_title <> new_title THEN 'retitled'
       END AS change_type,
       old_title, new_title, old_type, new_type
FROM earlier
FULL JOIN later USING (snapshot_id, form_id, previous_snapshot_id, question_id)
WHERE change_type IS NOT NULL
