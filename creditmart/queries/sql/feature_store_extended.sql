SELECT l.*, coalesce(fe_sum, 0) AS fe_sum, coalesce(fe_std, 0) AS fe_std,
       coalesce(high_engagement, 0) AS high_engagement,
       coalesce(engagement_variability, 0) AS engagement_variability, coalesce(age, 0) AS age,
       coalesce(occupation, 'Unknown') AS occupation, coalesce(ssn_valid, 0) AS ssn_valid,
       coalesce(age_bucket, 'Unknown') AS age_bucket,
       coalesce(occupation_risk_score, 0) AS occupation_risk_score,
       coalesce(annual_income, 0) AS annual_income, coalesce(type_of_loan, 'Unknown') AS type_of_loan,
       coalesce(credit_mix, 'Unknown') AS credit_mix,
       coalesce(credit_history_months, 0) AS credit_history_months,
       coalesce(debt_to_income_ratio, 0) AS debt_to_income_ratio,
       coalesce(payment_behaviour_score, 0) AS payment_behaviour_score,
       coalesce(credit_mix_score, 0) AS credit_mix_score,
       coalesce(installments_missed, 0) AS installments_missed,
       coalesce(financial_stress_score, 0) AS financial_stress_score,
       coalesce(credit_diversity_score, 0) AS credit_diversity_score,
       coalesce(payment_reliability_score, 0) AS payment_reliability_score,
       coalesce(credit_mix_score + payment_behaviour_score, 0) + coalesce(occupation_risk_score, 0)
           AS comprehensive_risk_score,
       '1.0' AS feature_store_version, CAST(run_date AS TIMESTAMP) AS processing_date
FROM extended_loan_rows l
JOIN run_calendar ON l.snapshot_date = run_date
LEFT JOIN silver_clickstream_extended c ON c.customer_id = l.customer_id AND c.snapshot_date = run_date
LEFT JOIN silver_attributes_extended a ON a.customer_id = l.customer_id AND a.processing_date = run_date
LEFT JOIN silver_financials_extended f ON f.customer_id = l.customer_id AND f.processing_date = run_date
LEFT JOIN financial_health_scores h ON h.customer_id = l.customer_id AND h.processing_date = run_date
