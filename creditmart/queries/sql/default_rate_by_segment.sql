WITH described AS (
    SELECT label, age_bucket, occupation, credit_mix
    FROM label_store_backfill l
    LEFT JOIN silver_attributes a ON a.customer_id = l.customer_id AND a.processing_date = l.snapshot_date
    LEFT JOIN silver_financials f ON f.customer_id = l.customer_id AND f.processing_date = l.snapshot_date)
SELECT dimension_name, coalesce(cell, 'Unknown') AS segment, count(*) AS label_rows,
       count(*) FILTER (label = 1) AS bad_rows, avg(label) AS bad_rate,
       avg(label) / (SELECT nullif(avg(label), 0) FROM described) AS lift
FROM described UNPIVOT INCLUDE NULLS (cell FOR dimension_name IN (age_bucket, occupation, credit_mix))
GROUP BY dimension_name, segment
