-- Each loan's delinquency bucket at each run date.
SELECT loan_id, snapshot_date,
       CASE WHEN max(dpd) >= 90 THEN '90+' WHEN max(dpd) >= 60 THEN '60-89' WHEN max(dpd) >= 30 THEN '30-59'
            WHEN max(dpd) >= 1 THEN '1-29' ELSE 'current' END AS bucket
FROM silver_ledger WHERE loan_id IS NOT NULL GROUP BY ALL
