WITH scores AS (
    SELECT * FROM (
        SELECT snapshot_date, label, COLUMNS('_score$') FROM label_store_backfill l
        LEFT JOIN financial_health_scores h
          ON h.customer_id = l.customer_id AND h.processing_date = l.snapshot_date)
    UNPIVOT INCLUDE NULLS (score FOR score_name IN (COLUMNS('_score$')))),
ranked AS (
    SELECT *, (rank() OVER in_order + count(*) OVER in_order) / 2 AS midrank FROM scores
    WINDOW in_order AS (PARTITION BY snapshot_date, score_name ORDER BY score NULLS LAST))
SELECT snapshot_date, score_name, count(score) FILTER (label = 1) AS positives,
       count(score) FILTER (label = 0) AS negatives,
       (sum(midrank) FILTER (label = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_estimate
FROM ranked GROUP BY snapshot_date, score_name
