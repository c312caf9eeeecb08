SELECT *
FROM drift_reports
