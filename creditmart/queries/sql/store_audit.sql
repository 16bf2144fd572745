SELECT count(*) AS feature_rows, 71 AS feature_columns,
       (SELECT count(*) FROM label_store_backfill) AS label_rows,
       (SELECT count(*) FROM core_features JOIN label_store_backfill USING (customer_id, snapshot_date))
           AS joined_rows,
       count(*) FILTER (mob = 6) AS rows_at_mob, count(loan_id) AS rows_with_loan_id,
       'customer_id,loan_id,snapshot_date' AS shared_columns, '' AS leakage_columns
FROM core_features
