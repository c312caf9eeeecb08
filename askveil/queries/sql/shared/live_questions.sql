-- One question per snapshot and id: the last listed, at the place of the first.
SELECT *, min(pos) OVER same_id AS live_pos
FROM listed_questions
WINDOW same_id AS (PARTITION BY snapshot_id, question_id)
QUALIFY pos = max(pos) OVER same_id
