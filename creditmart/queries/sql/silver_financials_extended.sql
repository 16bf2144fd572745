WITH profiles AS (
    SELECT s.* REPLACE ({number regexp_extract(b.annual_income, '^[0-9.]*')} AS annual_income,
                        b.type_of_loan AS type_of_loan),
           s.type_of_loan AS type_of_loan_clean
    FROM silver_financials s JOIN bronze_financials b
      ON s.customer_id IS NOT DISTINCT FROM b.customer_id AND s.processing_date = b.processing_date)
SELECT p.customer_id, snapshot_date, p.processing_date,
       p.* EXCLUDE (customer_id, snapshot_date, processing_date, credit_history_months),
       if(contains(type_of_loan, 'Personal Loan'), 1, 0) AS has_personal_loan,
       if(contains(type_of_loan, 'Home Equity Loan'), 1, 0) AS has_home_equity_loan,
       if(contains(type_of_loan, 'Credit-Builder Loan'), 1, 0) AS has_credit_builder_loan,
       if(contains(type_of_loan, 'Payday Loan'), 1, 0) AS has_payday_loan,
       if(contains(type_of_loan, 'Mortgage Loan'), 1, 0) AS has_mortgage_loan,
       if(contains(type_of_loan, 'Student Loan'), 1, 0) AS has_student_loan,
       if(contains(type_of_loan, 'Auto Loan'), 1, 0) AS has_auto_loan,
       credit_history_months,
       if(annual_income / 12 > 0, outstanding_debt / (annual_income / 12), 0) AS debt_to_income_ratio,
       payment_to_income AS payment_to_income_ratio, disposable_income,
       if(monthly_inhand_salary > 0, amount_invested_monthly / monthly_inhand_salary, 0)
           AS investment_to_income_ratio,
       does_min_payment, payment_behaviour_score, num_loan_types, credit_mix_score,
       if(delay_from_due_date > 0, 1, 0) AS has_overdue_amt,
       if(num_of_delayed_payment > 0, 1, 0) AS has_missed_payment
FROM profiles p JOIN silver_financial_features f
  ON p.customer_id IS NOT DISTINCT FROM f.customer_id AND p.processing_date = f.processing_date
