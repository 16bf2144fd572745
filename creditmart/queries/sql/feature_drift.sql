WITH cells AS (
    SELECT feature_name, snapshot_date, x,
           snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' AS in_baseline
    FROM bronze_clickstream UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS('^fe_')))),
cuts AS (
    SELECT feature_name, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT feature_name, list(x ORDER BY x) AS xs FROM cells
          WHERE in_baseline AND x IS NOT NULL GROUP BY feature_name)),
binned AS (
    SELECT *, if(x IS NULL, 10, len([p FOR p IN points IF p < x])) AS bin_no
    FROM cells LEFT JOIN cuts USING (feature_name)),
baseline AS (
    SELECT feature_name, histogram(bin_no) AS expected, count(*) AS total FROM binned
    WHERE in_baseline AND points IS NOT NULL GROUP BY feature_name),
shares AS (
    SELECT *, greatest(coalesce(actual[bin_no], 0) / row_count, 0.0001) AS a,
           greatest(coalesce(expected[bin_no], 0) / total, 0.0001) AS b
    FROM (SELECT feature_name, snapshot_date, count(*) AS row_count, count(*) - count(x) AS missing_count,
                 histogram(bin_no) AS actual, unnest(range(11)) AS bin_no
          FROM binned GROUP BY feature_name, snapshot_date)
    LEFT JOIN baseline USING (feature_name))
SELECT feature_name, snapshot_date, row_count, missing_count,
       sum((a - b) * ln(a / b)) FILTER (total > 0) AS psi
FROM shares GROUP BY ALL
