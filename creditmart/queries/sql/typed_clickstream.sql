-- The clickstream with dates parsed and missing values as null.
SELECT nullif(customer_id, '') AS customer_id, {date snapshot_date} AS snapshot_date,
       if(isnan(COLUMNS('^(fe_\d+)$')), NULL, COLUMNS('^(fe_\d+)$')) AS "\1"
FROM clickstream
