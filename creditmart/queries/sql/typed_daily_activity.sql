-- The dated rows of daily web activity, each with the first of the following month.
SELECT *, last_day(day) + 1 AS snapshot_date
FROM (SELECT nullif(customer_id, '') AS customer_id, {date snapshot_date} AS day,
             {number session_duration} AS session_duration, {number page_views} AS page_views,
             {number time_on_site} AS time_on_site
      FROM daily_activity)
WHERE day IS NOT NULL
