WITH incomes AS (
    SELECT {number regexp_replace(annual_income, '_$', '')} AS x FROM customer_financials),
fenced AS (
    SELECT x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER () AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS lo, q[3] + 1.5 * (q[3] - q[1]) AS hi
    FROM incomes)
SELECT count(x) AS value_count, min(q[1]) AS q1, min(q[2]) AS q2, min(q[3]) AS q3,
       min(x) FILTER (x >= lo) AS whisker_low, max(x) FILTER (x <= hi) AS whisker_high,
       count(*) FILTER (x < lo) AS outliers_low, count(*) FILTER (x > hi) AS outliers_high
FROM fenced
