WITH loans AS (
    SELECT loan_id, CAST(date_trunc('month', min(loan_start_date)) AS DATE) AS start_month,
           min(mob) FILTER (dpd >= 30) AS first_bad_mob
    FROM silver_ledger GROUP BY loan_id)
SELECT start_month, mob, count(DISTINCT loan_id) AS loan_count,
       count(DISTINCT loan_id) FILTER (dpd >= 30) AS bad_loans,
       count(DISTINCT loan_id) FILTER (first_bad_mob <= mob) AS ever_bad_loans,
       bad_loans / loan_count AS bad_rate, ever_bad_loans / loan_count AS ever_bad_rate
FROM silver_ledger JOIN loans USING (loan_id)
WHERE start_month IS NOT NULL
GROUP BY start_month, mob
