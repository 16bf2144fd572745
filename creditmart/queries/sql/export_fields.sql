-- Each non-empty exported line with its fields, which are null if it misuses quotes.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
    [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
     FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS f
FROM export_lines
WHERE line_text <> ''
