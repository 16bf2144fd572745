WITH RECURSIVE names AS (SELECT unnest(['current', '1-29', '30-59', '60-89', '90+']) AS bucket),
chances AS (
    SELECT from_bucket, to_bucket,
           sum(loan_count) / sum(sum(loan_count)) OVER (PARTITION BY from_bucket) AS chance
    FROM roll_rates GROUP BY from_bucket, to_bucket
    UNION ALL
    SELECT bucket, bucket, if(bucket IN (SELECT from_bucket FROM roll_rates), 0, 1) FROM names),
steps AS (
    SELECT 0 AS step_no, n.bucket AS bucket_name, CAST(count(loan_id) AS DOUBLE) AS expected_loans
    FROM names n LEFT JOIN loan_buckets b ON b.bucket = n.bucket AND snapshot_date = DATE '2024-12-01'
    GROUP BY n.bucket
    UNION ALL
    SELECT step_no + 1, to_bucket, sum(expected_loans * chance)
    FROM steps JOIN chances ON from_bucket = bucket_name
    WHERE step_no < 12 GROUP BY step_no, to_bucket)
SELECT * FROM steps
