-- Credit profiles with dates parsed; `precedence` is 1 for the row that wins its customer's day.
-- In the ordering, empty text stands for null and sorts lowest.
SELECT *, row_number() OVER (
    PARTITION BY customer_id, snapshot_date
    ORDER BY list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE snapshot_date), ''))) DESC) AS precedence
FROM (SELECT nullif(COLUMNS(* EXCLUDE snapshot_date), ''), {date snapshot_date} AS snapshot_date
      FROM customer_financials)
