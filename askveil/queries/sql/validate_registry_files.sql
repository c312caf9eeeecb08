WITH files AS (
    SELECT file_id, try_cast(document AS JSON) AS node FROM registry_files
), listed_entries AS (
    SELECT file_id, '/forms/' || (place - 1) AS path, e AS node,
           place > min(place) OVER (PARTITION BY file_id, json_extract(e, '$.form_id')) AS is_repeat
    FROM files, unnest(json_extract(node, '$.forms[*]')) WITH ORDINALITY AS listed(e, place)
), objects AS (
    SELECT file_id, '' AS path, node, false AS is_repeat, ['forms'] AS allowed FROM files
    UNION ALL
    SELECT *, ['form_id', 'form_name', 'target_table', 'status', 'fields'] FROM listed_entries
    UNION ALL
    SELECT file_id, path || '/fields/' || (place - 1), f, false,
           ['question_id', 'field_name', 'contains_phi', 'deid_method', 'field_type']
    FROM listed_entries, unnest(json_extract(node, '$.fields[*]')) WITH ORDINALITY AS listed(f, place)
), members AS (
    SELECT *, json_extract(node, '$.*')[list_position(json_keys(node), k)] AS v,
           json_type(v) AS kind, v ->> '$' AS content
    FROM objects, unnest(list_distinct(allowed || json_keys(node))) AS listed(k)
    WHERE json_type(node) = 'OBJECT'
)
SELECT file_id, path, if(node IS NULL, 'not_json', 'wrong_type') AS problem
FROM objects
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT file_id, path || '/' || k,
       CASE WHEN kind IS NULL
                THEN CASE WHEN k NOT IN ('contains_phi', 'deid_method', 'field_type') THEN 'missing' END
            WHEN NOT list_contains(allowed, k) THEN 'unknown_key'
            WHEN NOT CASE WHEN k IN ('forms', 'fields') THEN kind = 'ARRAY'
                          WHEN k = 'contains_phi' THEN kind = 'BOOLEAN'
                          WHEN k IN ('deid_method', 'field_type') THEN kind IN ('VARCHAR', 'NULL')
                          ELSE kind = 'VARCHAR' END THEN 'wrong_type'
            WHEN k IN ('form_id', 'form_name', 'question_id', 'field_name') AND content = '' THEN 'empty'
            WHEN k = 'status' AND content NOT IN ('active', 'pending_review', 'inactive')
              OR k = 'deid_method' AND content NOT IN ('hash', 'redact', 'generalize')
              OR k = 'field_type' AND content NOT IN ('date', 'age') THEN 'not_allowed'
            WHEN k = 'target_table' AND NOT regexp_full_match(content, '[a-z_]+') THEN 'bad_pattern'
            WHEN k = 'form_id' AND is_repeat THEN 'duplicate_id'
       END AS problem
FROM members
WHERE problem IS NOT NULL
