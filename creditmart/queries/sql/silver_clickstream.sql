SELECT *, fe_sum / 20 AS fe_mean, fe_1 * fe_2 AS fe_1_2_interaction
FROM (SELECT *, list_reduce(list_value(*COLUMNS('^fe_\d+$')), lambda a, b: a + b) AS fe_sum
      FROM (SELECT customer_id, snapshot_date,
                   coalesce(COLUMNS('^(fe_\d+)$'),
                            avg(COLUMNS('^(fe_\d+)$')) OVER (PARTITION BY snapshot_date), 0) AS "\1"
            FROM bronze_clickstream))
