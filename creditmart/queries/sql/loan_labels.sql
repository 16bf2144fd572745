-- One label per loan, customer and date: the worst.
SELECT loan_id, customer_id, snapshot_date, max(label) AS label, label_def
FROM label_store_backfill GROUP BY ALL
