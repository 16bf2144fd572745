SELECT * FROM typed_ledger WHERE snapshot_date = DATE '2023-01-01'
