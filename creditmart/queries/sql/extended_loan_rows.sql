-- The ledger columns of the extended store, for each loan row at month 6.
SELECT loan_id, customer_id, snapshot_date, mob, coalesce(dpd, 0) AS dpd, installment_completion_pct,
       payment_completion_pct, has_missed_payment, has_overdue_amt, paid_to_due_ratio,
       coalesce(debt_burden_pct, 0) AS debt_burden_pct, loan_health_score, risk_level, loan_amt,
       installment_num, overdue_amt, balance
FROM silver_ledger_extended WHERE mob = 6
