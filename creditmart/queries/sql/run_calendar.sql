-- The standard run dates.
SELECT CAST(DATE '2023-01-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS run_date FROM range(24) t(n)
