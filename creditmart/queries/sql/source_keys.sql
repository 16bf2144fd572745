-- Every row of the four core sources: its implied key, and its whole content as one text.
SELECT 'loan_ledger' AS table_name, loan_id AS id, snapshot_date, CAST(t AS VARCHAR) AS content
FROM typed_ledger t
UNION ALL SELECT 'clickstream', customer_id, snapshot_date, CAST(t AS VARCHAR) FROM typed_clickstream t
UNION ALL SELECT 'customer_attributes', customer_id, snapshot_date, CAST(t AS VARCHAR)
FROM (SELECT * EXCLUDE precedence FROM typed_attributes) t
UNION ALL SELECT 'customer_financials', customer_id, snapshot_date, CAST(t AS VARCHAR)
FROM (SELECT * EXCLUDE precedence FROM typed_financials) t
