SELECT customer_id, last_day(day) + 1 AS snapshot_date, age, income, credit_score
FROM (SELECT nullif(customer_id, '') AS customer_id, {date snapshot_date} AS day, {integer age} AS age,
             {number income} AS income, {integer credit_score} AS credit_score
      FROM daily_attributes)
WHERE day BETWEEN DATE '2022-12-01' AND DATE '2024-12-31'
QUALIFY row_number() OVER (
    PARTITION BY customer_id, last_day(day)
    ORDER BY day DESC, age DESC NULLS LAST, income DESC NULLS LAST, credit_score DESC NULLS LAST) = 1
