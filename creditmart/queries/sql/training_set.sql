SELECT loan_id, customer_id, snapshot_date, label, label_def,
       if(snapshot_date >= DATE '2024-07-01', 'oot', 'train_test') AS period_name, COLUMNS('^fe_')
FROM label_store_backfill LEFT JOIN typed_clickstream USING (customer_id, snapshot_date)
WHERE snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-08-31'
