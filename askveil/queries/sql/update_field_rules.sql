SELECT * EXCLUDE (place)
FROM edited_rules
