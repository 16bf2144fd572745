-- A row of nulls keeps every feature listed even when nothing is labelled.
WITH labelled AS (
    SELECT * EXCLUDE (loan_id, customer_id, snapshot_date, age_bucket, feature_store_version,
                      processing_date, label_def)
    FROM core_features JOIN loan_labels USING (loan_id, customer_id, snapshot_date)
    UNION ALL BY NAME SELECT NULL AS label)
SELECT feature_name, count(x) AS row_count,
       CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS correlation,
       avg(x) FILTER (label = 0) AS mean_good, avg(x) FILTER (label = 1) AS mean_bad
FROM labelled UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE label)))
GROUP BY feature_name
