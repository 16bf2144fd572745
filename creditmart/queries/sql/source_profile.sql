SELECT table_name, column_name, CAST(column_no AS INTEGER) AS column_no,
       CASE c.column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END
           AS data_type,
       count(holds) AS row_count, CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count
FROM source_columns c LEFT JOIN source_cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_no, c.column_type
