SELECT loan_id, customer_id, snapshot_date, age, income, credit_score, total_assets, total_liabilities,
       monthly_income, monthly_expenses, net_worth, savings_rate, session_duration, page_views,
       time_on_site, loan_amt, tenure, mob, dpd
FROM monthly_ledger
LEFT JOIN monthly_attributes USING (customer_id, snapshot_date)
LEFT JOIN monthly_financials USING (customer_id, snapshot_date)
LEFT JOIN monthly_activity USING (customer_id, snapshot_date)
