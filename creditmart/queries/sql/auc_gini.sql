WITH ranked AS (
    SELECT *, (rank() OVER in_order + count(*) OVER in_order) / 2 AS midrank
    FROM training_set UNPIVOT INCLUDE NULLS (score FOR score_name IN (COLUMNS('^fe_')))
    WINDOW in_order AS (PARTITION BY period_name, score_name ORDER BY score NULLS LAST)),
totals AS (
    SELECT period_name, score_name, count(score) FILTER (label = 1) AS positives,
           count(score) FILTER (label = 0) AS negatives, nullif(positives * negatives, 0) AS pairs,
           sum(midrank) FILTER (label = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2 AS wins
    FROM ranked GROUP BY period_name, score_name)
SELECT * EXCLUDE (pairs, wins), wins / pairs AS auc,
       round_even(1000 * (2 * wins - pairs) / pairs, 0) / 1000 AS gini
FROM totals
