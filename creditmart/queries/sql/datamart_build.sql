WITH stored AS (
    SELECT unnest(['bronze_lms', 'bronze_loan', 'silver_loan_daily', 'silver_loan']) AS table_name,
           snapshot_date AS run_date FROM typed_ledger
    UNION ALL SELECT unnest(['bronze_clickstream', 'silver_clickstream']), snapshot_date
              FROM typed_clickstream
    UNION ALL SELECT unnest(['bronze_attributes', 'silver_attributes']), processing_date
              FROM bronze_attributes
    UNION ALL SELECT unnest(['bronze_financials', 'silver_financials']), processing_date
              FROM bronze_financials
    UNION ALL SELECT 'gold_label_store', snapshot_date FROM label_store_backfill
    UNION ALL SELECT 'gold_feature_store', snapshot_date FROM core_features),
expected AS (
    SELECT run_date, unnest([
        'bronze_lms', 'bronze_loan', 'bronze_clickstream', 'bronze_attributes', 'bronze_financials',
        'silver_loan_daily', 'silver_loan', 'silver_clickstream', 'silver_attributes',
        'silver_financials', 'gold_label_store', 'gold_feature_store']) AS table_name
    FROM run_calendar)
SELECT table_name, run_date, count(stored.run_date) AS row_count
FROM expected LEFT JOIN stored USING (table_name, run_date)
GROUP BY ALL
