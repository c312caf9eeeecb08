SELECT row_id, pos, field_name, granularity,
       coalesce(by_granularity, '[GENERALIZED]') AS generalized_value
FROM typed_fields
WHERE deid_method = 'generalize' AND granularity IS NOT NULL
