SELECT * EXCLUDE (place)
FROM changes
