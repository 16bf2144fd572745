WITH numbers AS (
    SELECT table_name, column_name, {number cell} AS x FROM source_cells WHERE holds = 'number' AND isfinite(x)),
bounds AS (
    SELECT table_name, column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers GROUP BY ALL),
filled AS (
    SELECT table_name, column_name, least(floor(30 * (x - lo) / (hi - lo)), 29) AS bin_no, count(*) AS n
    FROM numbers JOIN bounds USING (table_name, column_name) GROUP BY ALL)
SELECT table_name, column_name, CAST(bin_no AS INTEGER) AS bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(30)) AS bin_no FROM bounds)
LEFT JOIN filled USING (table_name, column_name, bin_no)
