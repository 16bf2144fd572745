SELECT customer_id, last_day(day) + 1 AS snapshot_date, * EXCLUDE (customer_id, day),
       total_assets - total_liabilities AS net_worth,
       (monthly_income - monthly_expenses) / nullif(monthly_income, 0) AS savings_rate
FROM (SELECT nullif(customer_id, '') AS customer_id, {date snapshot_date} AS day,
             {number COLUMNS(* EXCLUDE (customer_id, snapshot_date))}
      FROM daily_financials)
WHERE day BETWEEN DATE '2022-12-01' AND DATE '2024-12-31'
QUALIFY row_number() OVER (
    PARTITION BY customer_id, last_day(day)
    ORDER BY day DESC, total_assets DESC NULLS LAST, total_liabilities DESC NULLS LAST,
             monthly_income DESC NULLS LAST, monthly_expenses DESC NULLS LAST) = 1
