WITH corrected AS (
    SELECT *, CAST(ceil(overdue_amt / nullif(due_amt, 0)) AS INTEGER) AS missed,
           CASE WHEN installment_num = 6 THEN if(
               overdue_amt > 0 AND snapshot_date - CAST(snapshot_date - to_months(missed) AS DATE) >= 30,
               1, 0) END AS new_label
    FROM ledger_corrections_merge WHERE snapshot_date IN (SELECT * FROM run_calendar))
SELECT loan_id, customer_id, snapshot_date, old_label, new_label,
       CASE WHEN old_label IS NULL THEN 'label_added' WHEN new_label IS NULL THEN 'label_removed'
            ELSE 'label_changed' END AS finding, change_type
FROM corrected
LEFT JOIN (SELECT loan_id, snapshot_date, max(label) AS old_label
           FROM label_store_backfill GROUP BY ALL) USING (loan_id, snapshot_date)
WHERE old_label IS DISTINCT FROM new_label
