-- The columns of the four core sources, with their positions and stored types.
SELECT 'loan_ledger' AS table_name, column_name, column_type, row_number() OVER () AS column_no
FROM (DESCRIBE loan_ledger)
UNION ALL SELECT 'clickstream', column_name, column_type, row_number() OVER () FROM (DESCRIBE clickstream)
UNION ALL SELECT 'customer_attributes', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE customer_attributes)
UNION ALL SELECT 'customer_financials', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE customer_financials)
