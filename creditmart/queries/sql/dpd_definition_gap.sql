WITH both_ways AS (
    SELECT coalesce(installment_num, 0) AS arrears_mob, mob AS schedule_mob,
           coalesce(dpd >= 30, false) AS by_schedule,
           coalesce(overdue_amt > 0 AND snapshot_date - 30 >= snapshot_date
                    - to_months(CAST(ceil(overdue_amt / nullif(due_amt, 0)) AS INTEGER)), false) AS by_arrears
    FROM bronze_ledger_cumulative)
SELECT arrears_mob AS mob, count(*) AS row_count,
       count(*) FILTER (schedule_mob IS DISTINCT FROM arrears_mob) AS mob_differs,
       count(*) FILTER (by_arrears AND by_schedule) AS bad_both,
       count(*) FILTER (by_arrears AND NOT by_schedule) AS bad_arrears_only,
       count(*) FILTER (by_schedule AND NOT by_arrears) AS bad_schedule_only
FROM both_ways GROUP BY arrears_mob
