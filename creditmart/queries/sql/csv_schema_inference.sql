WITH headers AS (
    SELECT file_name, line_text, len(f) AS width, generate_subscripts(f, 1) AS column_no,
           unnest(f) AS column_name
    FROM export_fields WHERE line_no = 1),
cells AS (
    SELECT h.file_name, column_no, column_name, l.f[column_no] AS cell
    FROM headers h LEFT JOIN export_fields l
      ON l.file_name = h.file_name AND l.line_text <> h.line_text AND len(l.f) = width)
SELECT file_name, CAST(column_no AS INTEGER) AS column_no, column_name, count(cell) AS filled_count,
       CASE WHEN count(cell) = 0 THEN 'text'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) THEN 'integer'
            WHEN count({number cell}) = count(cell) THEN 'decimal'
            WHEN count({date cell}) = count(cell) THEN 'date'
            ELSE 'text' END AS inferred_type
FROM cells
GROUP BY file_name, column_no, column_name
