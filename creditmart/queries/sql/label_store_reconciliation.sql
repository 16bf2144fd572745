SELECT loan_id,
       CASE WHEN bool_and(core) THEN 'core_only' WHEN bool_or(core) THEN 'label_differs'
            ELSE 'monthly_only' END AS finding,
       max(label) FILTER (core) AS core_label, max(label) FILTER (NOT core) AS monthly_label,
       min(snapshot_date) FILTER (core) AS core_date, min(snapshot_date) FILTER (NOT core) AS monthly_date
FROM (SELECT true AS core, * FROM label_store_backfill UNION ALL SELECT false, * FROM monthly_label_store)
WHERE loan_id IS NOT NULL
GROUP BY loan_id HAVING core_label IS DISTINCT FROM monthly_label
