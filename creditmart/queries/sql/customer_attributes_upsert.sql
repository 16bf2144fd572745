SELECT *, min(snapshot_date) OVER (PARTITION BY customer_id) AS first_seen_date
FROM attribute_versions
WHERE customer_id IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
