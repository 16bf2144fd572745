SELECT loan_id, min(l.snapshot_date) FILTER (mob = 6) AS snapshot_date,
       max(if(mob = 6 AND dpd >= 30, 1, 0)) AS label_at_mob, max(if(dpd >= 30, 1, 0)) AS label_ever,
       min(l.snapshot_date) FILTER (dpd >= 30) AS first_bad_date,
       CAST(count(DISTINCT mob) AS INTEGER) AS months_seen
FROM silver_ledger l
WHERE loan_id IS NOT NULL AND mob BETWEEN 1 AND 6
GROUP BY loan_id HAVING max(mob) = 6
