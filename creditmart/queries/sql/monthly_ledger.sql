WITH last_rows AS (
    SELECT * FROM typed_ledger
    WHERE snapshot_date BETWEEN DATE '2022-12-01' AND DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, customer_id, last_day(snapshot_date)
        ORDER BY snapshot_date DESC, loan_start_date DESC NULLS LAST, tenure DESC NULLS LAST,
                 installment_num DESC NULLS LAST, loan_amt DESC NULLS LAST, due_amt DESC NULLS LAST,
                 paid_amt DESC NULLS LAST, overdue_amt DESC NULLS LAST, balance DESC NULLS LAST) = 1)
SELECT *, installment_num AS mob,
       CAST(ceil(overdue_amt / nullif(due_amt, 0)) AS INTEGER) AS installments_missed,
       CASE WHEN installments_missed > 0
            THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date,
       CAST(if(overdue_amt > 0, snapshot_date - first_missed_date, 0) AS INTEGER) AS dpd
FROM (SELECT * REPLACE (last_day(snapshot_date) + 1 AS snapshot_date) FROM last_rows)
