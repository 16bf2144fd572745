-- Every value of the four core sources as text, null where missing, with what its column holds.
WITH cells AS (
    SELECT 'loan_ledger' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM loan_ledger)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'clickstream', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM clickstream)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_attributes', * FROM customer_attributes
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_financials', * FROM customer_financials
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, column_type, nullif(cell, if(column_type = 'DOUBLE', 'nan', '')) AS cell,
       CASE WHEN column_name IN ('snapshot_date', 'loan_start_date') THEN 'date'
            WHEN column_type <> 'VARCHAR' OR column_name = 'age'
                 OR (table_name = 'customer_financials' AND column_no BETWEEN 2 AND 16) THEN 'number'
            ELSE 'text' END AS holds
FROM cells JOIN source_columns USING (table_name, column_name)
