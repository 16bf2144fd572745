-- The income, debt and untouched credit mix of each credit profile version.
SELECT customer_id, snapshot_date AS financials_date,
       {number regexp_replace(annual_income, '_$', '')} AS annual_income,
       {number outstanding_debt} AS outstanding_debt, credit_mix
FROM financial_versions
WHERE customer_id IS NOT NULL
