SELECT * EXCLUDE row_count FROM activity_by_month
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
