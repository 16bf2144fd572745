SELECT loan_id, customer_id, if(dpd >= 30, 1, 0) AS label, '30dpd_6mob' AS label_def, snapshot_date,
       if(snapshot_date IN (SELECT snapshot_date FROM typed_late_rows), 1, 0) AS was_rerun
FROM ledger_delinquency
WHERE mob = 6 AND snapshot_date IN (SELECT run_date FROM run_calendar)
