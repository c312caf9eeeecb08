SELECT *
FROM access_reports
