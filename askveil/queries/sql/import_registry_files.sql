SELECT *
FROM imported_entries
