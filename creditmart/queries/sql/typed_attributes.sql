-- Attribute versions with dates parsed; `precedence` is 1 for the row that wins its customer's day.
SELECT *, row_number() OVER (
    PARTITION BY customer_id, snapshot_date
    ORDER BY customer_name DESC NULLS LAST, age DESC NULLS LAST, ssn DESC NULLS LAST,
             occupation DESC NULLS LAST) AS precedence
FROM (SELECT nullif(COLUMNS(* EXCLUDE snapshot_date), ''), {date snapshot_date} AS snapshot_date
      FROM customer_attributes)
