SELECT * EXCLUDE received_at,
       CASE count(received_at) OVER same_key
            WHEN 0 THEN 'kept' WHEN count(*) OVER same_key THEN 'inserted' ELSE 'updated' END AS change_type
FROM (SELECT * FROM typed_ledger UNION ALL BY NAME SELECT * FROM typed_late_rows)
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
WINDOW same_key AS (PARTITION BY loan_id, snapshot_date)
QUALIFY row_number() OVER (
    same_key ORDER BY received_at DESC NULLS LAST, customer_id DESC NULLS LAST,
    loan_start_date DESC NULLS LAST, tenure DESC NULLS LAST, installment_num DESC NULLS LAST,
    loan_amt DESC NULLS LAST, due_amt DESC NULLS LAST, paid_amt DESC NULLS LAST,
    overdue_amt DESC NULLS LAST, balance DESC NULLS LAST) = 1
