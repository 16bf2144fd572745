SELECT customer_id, snapshot_date, f.loan_id, l.loan_id AS label_loan_id, mob, annual_income,
       credit_mix_score, combined_risk_score, label, label_def
FROM core_features f JOIN label_store_backfill l USING (customer_id, snapshot_date)
ORDER BY snapshot_date, customer_id, f.loan_id NULLS FIRST, l.loan_id NULLS FIRST, label
LIMIT 5
