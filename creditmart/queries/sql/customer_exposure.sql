WITH loans AS (
    SELECT customer_id, loan_id, snapshot_date, max(balance) AS balance, max(overdue_amt) AS overdue,
           max(coalesce(dpd, 0)) AS dpd
    FROM silver_ledger WHERE customer_id IS NOT NULL AND loan_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, snapshot_date, count(*) AS loan_count, count(*) FILTER (dpd >= 30) AS bad_loans,
       sum(balance) AS total_balance, coalesce(sum(overdue) FILTER (overdue > 0), 0) AS total_arrears,
       max(dpd) AS worst_dpd,
       max(max(dpd)) OVER (PARTITION BY customer_id ORDER BY snapshot_date
                           RANGE INTERVAL 5 MONTH PRECEDING) AS worst_dpd_6m
FROM loans GROUP BY customer_id, snapshot_date
