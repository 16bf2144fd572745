WITH variants AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id, snapshot_date) AS n
    FROM (SELECT DISTINCT * FROM silver_ledger WHERE loan_id IS NOT NULL))
SELECT v.loan_id,
       CAST(date_diff('month', min(v.snapshot_date), max(v.snapshot_date)) + 1
            - count(DISTINCT v.snapshot_date) AS INTEGER) AS missing_months,
       CAST(count(DISTINCT v.snapshot_date) FILTER (v.n > 1) AS INTEGER) AS conflict_dates,
       CAST(count(*) FILTER (v.n = 1 AND abs(e.balance - v.paid_amt - v.balance) > 0.005) AS INTEGER)
           AS balance_breaks,
       CAST(count(DISTINCT v.customer_id) AS INTEGER) AS customer_count
FROM variants v LEFT JOIN variants e
  ON e.loan_id = v.loan_id AND e.snapshot_date + INTERVAL 1 MONTH = v.snapshot_date AND e.n = 1
GROUP BY v.loan_id
HAVING missing_months + conflict_dates + balance_breaks > 0 OR customer_count <> 1
