SELECT * FROM feature_store_core WHERE snapshot_date IN (DATE '2024-11-01', DATE '2024-12-01')
