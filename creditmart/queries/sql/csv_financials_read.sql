SELECT file_name, line_no, f[1] AS customer_id, f[2] AS annual_income, f[3] AS monthly_inhand_salary,
       f[4] AS num_bank_accounts, f[5] AS num_credit_card, f[6] AS interest_rate, f[7] AS num_of_loan,
       f[8] AS delay_from_due_date, f[9] AS num_of_delayed_payment, f[10] AS changed_credit_limit,
       f[11] AS num_credit_inquiries, f[12] AS outstanding_debt, f[13] AS credit_utilization_ratio,
       f[14] AS total_emi_per_month, f[15] AS amount_invested_monthly, f[16] AS monthly_balance,
       f[17] AS type_of_loan, f[18] AS credit_mix, f[19] AS credit_history_age,
       f[20] AS payment_of_min_amount, f[21] AS payment_behaviour, f[22] AS snapshot_date
FROM export_fields
WHERE source_name = 'financials' AND len(f) = 22
  AND line_text <> (SELECT string_agg(column_name, ',') FROM (DESCRIBE customer_financials))
