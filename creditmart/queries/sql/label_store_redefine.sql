SELECT run_date, max(if(l.mob IS NULL, NULL, threshold || 'dpd_' || d.mob || 'mob')) AS label_def,
       count(l.mob) AS row_count, count(*) FILTER (dpd >= threshold) AS bad_rows
FROM (SELECT run_date, if(year(run_date) = 2023, 60, 30) AS threshold,
             if(year(run_date) = 2023, 10, 6) AS mob FROM run_calendar) d
LEFT JOIN silver_ledger l ON snapshot_date = run_date AND l.mob = d.mob
GROUP BY run_date
