-- The raw layer with its times as instants and its stored fields as a list.
SELECT * EXCLUDE (items),
       [CASE WHEN regexp_full_match(
                 t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
             THEN make_timestamp(epoch_us(try_cast(
                 regexp_replace(t, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
        END FOR t IN [submitted_at, ingested_at]] AS instants,
       instants[1] AS submitted, instants[2] AS ingested,
       if(list_bool_and([json_type(f, ['$.field_name', '$.value'])
                         IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR'] FOR f IN items]),
          [{stored_name: f ->> 'field_name', value: f ->> 'value'} FOR f IN items], []) AS fields
FROM (SELECT *, json_extract(try_cast(fields_json AS JSON), '$[*]') AS items FROM raw_responses)
