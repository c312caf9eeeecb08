WITH expected AS (
    SELECT * FROM source_answers WHERE submitted_at < TIMESTAMP '2026-03-01'
), responses AS (
    SELECT form_id, any_value(answers) IS NOT NULL AS in_source, count(row_id) AS copies,
           bool_or([f.value FOR f IN fields] <> answers) AS differs
    FROM expected
    FULL JOIN raw_rows USING (form_id, response_id)
    GROUP BY form_id, response_id
)
SELECT form_id, count(*) FILTER (in_source) AS source_count, sum(copies)::BIGINT AS stored_rows,
       count(*) FILTER (copies = 0) AS missing, count(*) FILTER (NOT in_source) AS extra,
       count(*) FILTER (copies > 1) AS duplicated, count(*) FILTER (differs) AS altered,
       missing + extra + duplicated + altered = 0 AS is_reconciled
FROM responses
GROUP BY form_id
HAVING source_count > 0
