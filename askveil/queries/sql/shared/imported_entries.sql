-- The entries of the registry documents that load, the last of each form in a file.
SELECT file_id, e ->> 'form_id' AS form_id, e ->> 'form_name' AS form_name,
       e ->> 'target_table' AS target_table, coalesce(e ->> 'status', 'active') AS status,
       json_array_length(e, '$.fields')::INT AS field_count,
       len([f FOR f IN json_extract(e, '$.fields[*].contains_phi') IF f = 'true'])::INT AS phi_fields
FROM registry_files,
     unnest(json_extract(try_cast(document AS JSON), '$.forms[*]')) WITH ORDINALITY AS listed(e, place)
QUALIFY place = max(place) OVER (PARTITION BY file_id, form_id)
    AND bool_and(
        json_type(e, ['$.form_id', '$.form_name', '$.target_table', '$.fields'])
            IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'ARRAY']
        AND coalesce(json_type(e, '$.status'), 'VARCHAR') = 'VARCHAR'
        AND coalesce(list_bool_and([
            json_type(f, ['$.question_id', '$.field_name']) IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR']
            AND coalesce(json_type(f, '$.contains_phi'), 'BOOLEAN') = 'BOOLEAN'
            AND coalesce(json_type(f, '$.deid_method'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(f, '$.field_type'), 'NULL') IN ('VARCHAR', 'NULL')
            FOR f IN json_extract(e, '$.fields[*]')
        ]), true)
    ) OVER (PARTITION BY file_id)
