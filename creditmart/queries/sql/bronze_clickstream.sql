SELECT * FROM typed_clickstream WHERE snapshot_date IN (SELECT run_date FROM run_calendar)
