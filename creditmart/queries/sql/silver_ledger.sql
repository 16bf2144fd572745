SELECT * EXCLUDE late FROM ledger_delinquency
WHERE NOT late AND snapshot_date IN (SELECT run_date FROM run_calendar)
