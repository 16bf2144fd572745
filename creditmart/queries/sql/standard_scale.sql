SELECT loan_id, customer_id, snapshot_date, label, period_name,
       (COLUMNS('^(fe_\d+)$') - avg(if(period_name = 'oot', NULL, COLUMNS('^(fe_\d+)$'))) OVER ())
       / coalesce(nullif(stddev_pop(if(period_name = 'oot', NULL, COLUMNS('^(fe_\d+)$'))) OVER (), 0), 1)
           AS "\1"
FROM training_set
