-- Web activity per customer for every month that has rows.
SELECT customer_id, snapshot_date, count(*) AS row_count,
       TRY_CAST(trunc(avg(session_duration)) AS INTEGER) AS session_duration,
       TRY_CAST(trunc(sum(page_views)) AS INTEGER) AS page_views,
       TRY_CAST(trunc(avg(time_on_site)) AS INTEGER) AS time_on_site
FROM typed_daily_activity GROUP BY customer_id, snapshot_date
