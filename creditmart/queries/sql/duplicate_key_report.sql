WITH keys AS (
    SELECT table_name, id IS NOT NULL AND snapshot_date IS NOT NULL AS keyed, count(*) AS n,
           count(DISTINCT content) AS variants
    FROM source_keys GROUP BY table_name, id, snapshot_date)
SELECT table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (NOT keyed), 0) AS BIGINT) AS keyless_rows,
       count(*) FILTER (keyed) AS key_count, count(*) FILTER (keyed AND n > 1) AS repeated_keys,
       count(*) FILTER (keyed AND variants > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (keyed), 0) AS max_rows_per_key
FROM (SELECT DISTINCT table_name FROM source_columns) LEFT JOIN keys USING (table_name)
GROUP BY table_name
