-- Every ledger row and late row, zero filled, with its delinquency measured from the arrears.
WITH filled AS (
    SELECT late, loan_id, customer_id, loan_start_date,
           coalesce(COLUMNS('^(tenure|installment_num|.*_amt|balance)$'), 0) AS "\1", snapshot_date
    FROM (SELECT false AS late, * FROM typed_ledger
          UNION ALL SELECT true, * EXCLUDE received_at FROM typed_late_rows))
SELECT *, installment_num AS mob,
       CASE WHEN due_amt = 0 THEN 0 ELSE CAST(ceil(overdue_amt / due_amt) AS INTEGER) END
           AS installments_missed,
       CASE WHEN installments_missed > 0
            THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date,
       CAST(CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END AS INTEGER) AS dpd
FROM filled
