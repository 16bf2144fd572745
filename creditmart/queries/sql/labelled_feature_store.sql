SELECT * FROM feature_store_core JOIN loan_labels USING (loan_id, customer_id, snapshot_date)
