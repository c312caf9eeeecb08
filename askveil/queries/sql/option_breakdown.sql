SELECT form_id, field_name, option_text, count(*) AS times_chosen,
       count(*) / any_value(lists) AS chosen_share,
       avg(list_position(choices, option_text)) AS mean_position
FROM (
    SELECT form_id, field_name, try_cast(protected_value AS JSON) AS doc, doc ->> '$[*]' AS choices,
           count(*) OVER (PARTITION BY form_id, field_name) AS lists
    FROM classified_fields
    WHERE list_distinct(json_type(doc, '$[*]')) = ['VARCHAR']
), unnest(list_distinct(choices)) AS listed(option_text)
GROUP BY ALL
