WITH dealt AS (
    SELECT label, CASE WHEN period_name = 'oot' THEN 'oot'
                       WHEN row_number() OVER class <= (count(*) OVER class + 2) // 5 THEN 'test'
                       ELSE 'train' END AS split_name
    FROM training_set
    WINDOW class AS (PARTITION BY period_name, label))
SELECT split_name, count(*) AS row_count,
       round_even(100 * sum(label) / count(*), 0) / 100 AS label_rate
FROM dealt GROUP BY split_name
