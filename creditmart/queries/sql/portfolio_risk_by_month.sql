SELECT snapshot_date, coalesce(l.risk_level, 'All') AS risk_level, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count, sum(balance) AS total_balance,
       coalesce(sum(overdue_amt) FILTER (overdue_amt > 0), 0) AS total_arrears,
       avg(loan_health_score) AS mean_health
FROM silver_ledger_extended l JOIN run_calendar ON snapshot_date = run_date
GROUP BY snapshot_date, ROLLUP (l.risk_level)
