WITH versions AS (
    SELECT 'attributes' AS source, customer_id, snapshot_date FROM attribute_versions
    UNION ALL SELECT 'financials', customer_id, snapshot_date FROM financial_versions),
covered AS (
    SELECT snapshot_date,
           EXISTS (SELECT 1 FROM typed_clickstream c
                   WHERE c.customer_id = l.customer_id AND c.snapshot_date = l.snapshot_date) AS visited,
           EXISTS (SELECT 1 FROM versions v WHERE source = 'attributes'
                   AND v.customer_id = l.customer_id AND v.snapshot_date <= l.snapshot_date) AS described,
           EXISTS (SELECT 1 FROM versions v WHERE source = 'financials'
                   AND v.customer_id = l.customer_id AND v.snapshot_date <= l.snapshot_date) AS rated,
           EXISTS (SELECT 1 FROM versions v
                   WHERE v.customer_id = l.customer_id AND v.snapshot_date > l.snapshot_date) AS revised
    FROM label_store_backfill l)
SELECT snapshot_date, count(*) AS label_rows, count(*) FILTER (visited) AS with_clickstream,
       count(*) FILTER (described) AS with_attributes, count(*) FILTER (rated) AS with_financials,
       count(*) FILTER (visited AND described AND rated) AS with_all,
       count(*) FILTER (revised) AS with_future_version
FROM covered GROUP BY snapshot_date
