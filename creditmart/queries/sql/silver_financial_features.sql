SELECT customer_id, processing_date,
       if(annual_income / 12 > 0, outstanding_debt / (annual_income / 12), 0) AS debt_to_income,
       if(monthly_inhand_salary > 0, total_emi_per_month / monthly_inhand_salary, 0) AS payment_to_income,
       monthly_inhand_salary - total_emi_per_month AS disposable_income,
       if(payment_of_min_amount = 'Yes', 1, 0) AS does_min_payment,
       CASE WHEN contains(payment_behaviour, 'High_spent') THEN 3
            WHEN contains(payment_behaviour, 'Medium_spent') THEN 2
            WHEN contains(payment_behaviour, 'Low_spent') THEN 1 ELSE 0 END AS payment_behaviour_score,
       CAST(if(type_of_loan = 'None', 0, len(string_split(type_of_loan, ','))) AS INTEGER) AS num_loan_types,
       CASE credit_mix WHEN 'Good' THEN 2 WHEN 'Bad' THEN 0 ELSE 1 END AS credit_mix_score
FROM silver_financials
