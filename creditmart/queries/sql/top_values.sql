SELECT table_name, column_name,
       CAST(row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY count(*) DESC, cell NULLS FIRST) AS INTEGER) AS rank_no,
       cell AS value_text, count(*) AS value_count
FROM source_cells
WHERE column_type = 'VARCHAR'
GROUP BY table_name, column_name, cell
QUALIFY rank_no <= 10
