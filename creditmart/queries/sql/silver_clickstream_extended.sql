SELECT * EXCLUDE (m, fe_1_2_interaction),
       list_stddev_pop(m) AS fe_std, list_min(m) AS fe_min, list_max(m) AS fe_max,
       fe_max - fe_min AS fe_range, fe_1_2_interaction, fe_3 * fe_4 AS fe_3_4_interaction,
       coalesce(list_sum([x FOR x IN m IF x > 0]), 0) AS fe_sum_positive,
       coalesce(list_sum([x FOR x IN m IF x < 0]), 0) AS fe_sum_negative,
       CAST(len([x FOR x IN m IF x > 0]) AS INTEGER) AS fe_count_positive,
       CAST(len([x FOR x IN m IF x < 0]) AS INTEGER) AS fe_count_negative,
       if(fe_sum > 1.5 * fe_mean, 1, 0) AS high_engagement,
       fe_std / if(fe_mean = 0, 1, fe_mean) AS engagement_variability
FROM (SELECT *, list_value(*COLUMNS('^fe_\d+$')) AS m FROM silver_clickstream)
