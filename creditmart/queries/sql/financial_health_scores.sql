SELECT customer_id, processing_date, 1.2 * outstanding_debt AS loan_amt,
       credit_history_months / 12 AS installment_num,
       if(has_overdue_amt = 1, 0.1 * outstanding_debt, 0) AS overdue_amt,
       monthly_balance AS balance, num_of_delayed_payment AS installments_missed,
       debt_to_income_ratio + payment_to_income_ratio
           + (if(credit_utilization_ratio > 80, 1, 0) + if(credit_utilization_ratio > 50, 1, 0))
           AS financial_stress_score,
       num_credit_card + num_loan_types AS credit_diversity_score,
       5 - num_of_delayed_payment / 5 + 2 * does_min_payment AS payment_reliability_score
FROM silver_financials_extended
