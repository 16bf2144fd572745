SELECT DISTINCT snapshot_date, mob FROM silver_ledger
