SELECT table_name, column_name, count(holds) AS row_count, count(holds) - count(cell) AS missing_count,
       count(cell) FILTER (holds = 'date' AND {date cell} IS NULL
                           OR holds = 'number' AND {number repaired} IS NULL) AS unreadable_count
FROM source_columns
LEFT JOIN (SELECT *, if(column_name = 'annual_income', regexp_replace(cell, '_$', ''), cell) AS repaired
           FROM source_cells) USING (table_name, column_name)
GROUP BY table_name, column_name
