-- The late ledger rows with dates parsed and missing values as null.
SELECT nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id,
       {date loan_start_date} AS loan_start_date, tenure, installment_num,
       if(isnan(COLUMNS('^(.*_amt|balance)$')), NULL, COLUMNS('^(.*_amt|balance)$')) AS "\1",
       {date snapshot_date} AS snapshot_date, received_at
FROM ledger_late_rows
