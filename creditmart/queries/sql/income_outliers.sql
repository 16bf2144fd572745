SELECT *
FROM (SELECT customer_id, snapshot_date,
             {number regexp_replace(annual_income, '_$', '')} AS annual_income
      FROM typed_financials)
WHERE annual_income < (SELECT whisker_low FROM income_boxplot)
   OR annual_income > (SELECT whisker_high FROM income_boxplot)
