SELECT b.snapshot_date, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY b.snapshot_date, a.bucket) AS roll_rate
FROM loan_buckets a JOIN loan_buckets b
  ON a.loan_id = b.loan_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
GROUP BY b.snapshot_date, a.bucket, b.bucket
