SELECT *,
       round(date_diff('month', loan_start_date, snapshot_date)
             + CASE WHEN loan_start_date = last_day(loan_start_date)
                         AND snapshot_date = last_day(snapshot_date) THEN 0
                    ELSE (day(snapshot_date) - day(loan_start_date)) / 31 END, 8) AS months_diff,
       CAST(ceil(months_diff) AS INTEGER) AS mob,
       CAST(CASE WHEN overdue_amt > 0
                 THEN snapshot_date - loan_start_date - 30 * (installment_num - 1)
                 ELSE 0 END AS INTEGER) AS dpd,
       DATE '2024-12-01' AS processing_date
FROM typed_ledger
WHERE snapshot_date <= DATE '2024-12-01'
