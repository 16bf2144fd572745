-- All 71 columns of the core feature store.
WITH joined AS (
    SELECT c.*, l.loan_id, l.loan_amt, l.balance, l.overdue_amt, l.paid_amt, l.due_amt, l.tenure,
           l.installment_num, l.mob, l.dpd,
           a.age, a.age_bucket, a.is_lawyer, a.is_mechanic, a.is_mediamanager, a.ssn_valid,
           f.* EXCLUDE (customer_id, snapshot_date, processing_date, type_of_loan, credit_mix,
                        credit_history_age, payment_of_min_amount, payment_behaviour),
           d.* EXCLUDE (customer_id, processing_date),
           coalesce(credit_mix_score, 0) + coalesce(payment_behaviour_score, 0)
               - if(num_of_delayed_payment > 0, 1, 0) AS combined_risk_score,
           if(fe_sum > 0, 1, 0) AS digital_engagement_score,
           annual_income / if(age > 0, age, 30) AS income_to_age_ratio,
           if(loan_amt > 0, balance / loan_amt, 0) AS loan_utilization_ratio,
           if(loan_amt > 0, paid_amt / loan_amt, 0) AS payment_completion_ratio
    FROM silver_clickstream c
    LEFT JOIN (SELECT * FROM silver_ledger WHERE mob = 6) l
      ON l.customer_id = c.customer_id AND l.snapshot_date = c.snapshot_date
    LEFT JOIN silver_attributes a ON a.customer_id = c.customer_id AND a.processing_date = c.snapshot_date
    LEFT JOIN silver_financials f ON f.customer_id = c.customer_id AND f.processing_date = c.snapshot_date
    LEFT JOIN silver_financial_features d
      ON d.customer_id = c.customer_id AND d.processing_date = c.snapshot_date)
SELECT customer_id, snapshot_date, loan_id, age_bucket,
       CAST(coalesce(COLUMNS(* EXCLUDE (customer_id, snapshot_date, loan_id, age_bucket)), 0) AS DOUBLE),
       '1.0' AS feature_store_version, CAST(snapshot_date AS TIMESTAMP) AS processing_date
FROM joined
