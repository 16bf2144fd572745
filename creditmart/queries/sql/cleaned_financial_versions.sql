-- Each credit profile version with typed numbers, placeholders spelled out and history in months.
WITH repaired AS (
    SELECT * REPLACE (regexp_replace(annual_income, '_$', '') AS annual_income) FROM financial_versions)
SELECT customer_id,
       {number COLUMNS(* EXCLUDE (customer_id, type_of_loan, credit_mix, credit_history_age,
                                  payment_of_min_amount, payment_behaviour, snapshot_date))},
       coalesce(type_of_loan, 'None') AS type_of_loan,
       if(credit_mix = '_', 'Unknown', credit_mix) AS credit_mix,
       credit_history_age, payment_of_min_amount, payment_behaviour, snapshot_date,
       TRY_CAST(CASE
           WHEN credit_history_age LIKE '%Years%' THEN
               12 * TRY_CAST(regexp_extract(credit_history_age, '(\d+) Years', 1) AS DOUBLE)
               + if(credit_history_age LIKE '%Months%',
                    TRY_CAST(regexp_extract(credit_history_age, 'and (\d+) Months', 1) AS DOUBLE), 0)
           WHEN credit_history_age LIKE '%Months%' THEN
               TRY_CAST(regexp_extract(credit_history_age, '(\d+) Months', 1) AS DOUBLE)
           ELSE 0 END AS INTEGER) AS credit_history_months
FROM repaired
