SELECT customer_id, snapshot_date, fe_sum, fe_mean, fe_1_2_interaction, loan_id, loan_amt, balance,
       overdue_amt, paid_amt, due_amt, tenure, installment_num, mob, dpd, age, age_bucket, is_lawyer,
       is_mechanic, is_mediamanager, ssn_valid, annual_income, num_of_delayed_payment, credit_mix_score,
       credit_history_months, does_min_payment, payment_behaviour_score, debt_to_income,
       payment_to_income, disposable_income, num_loan_types, combined_risk_score,
       digital_engagement_score, income_to_age_ratio, loan_utilization_ratio, payment_completion_ratio,
       feature_store_version, processing_date
FROM core_features
