SELECT v.*, run_date AS processing_date
FROM attribute_versions v JOIN run_calendar ON snapshot_date <= run_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id, run_date)
