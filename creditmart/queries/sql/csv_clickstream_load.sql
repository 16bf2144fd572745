WITH lines AS (
    SELECT file_name, line_no, CASE WHEN len(f) = 22 THEN f END AS f
    FROM export_fields
    WHERE source_name = 'clickstream'
      AND line_text <> (SELECT string_agg(column_name, ',') FROM (DESCRIBE clickstream))),
typed AS (
    SELECT *, f[1] AS customer_id, {date f[2]} AS snapshot_date,
           {number f[3]} AS fe_1, {number f[4]} AS fe_2, {number f[5]} AS fe_3,
           {number f[6]} AS fe_4, {number f[7]} AS fe_5, {number f[8]} AS fe_6,
           {number f[9]} AS fe_7, {number f[10]} AS fe_8, {number f[11]} AS fe_9,
           {number f[12]} AS fe_10, {number f[13]} AS fe_11, {number f[14]} AS fe_12,
           {number f[15]} AS fe_13, {number f[16]} AS fe_14, {number f[17]} AS fe_15,
           {number f[18]} AS fe_16, {number f[19]} AS fe_17, {number f[20]} AS fe_18,
           {number f[21]} AS fe_19, {number f[22]} AS fe_20
    FROM lines)
SELECT file_name, line_no,
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN f[2] IS NOT NULL AND snapshot_date IS NULL THEN 'bad_value'
            WHEN list_count(f[3:]) > list_count(measures) THEN 'bad_value'
            ELSE 'ok' END AS status,
       * EXCLUDE (file_name, line_no, f, measures)
FROM (SELECT *, list_value(*COLUMNS('^fe_')) AS measures FROM typed)
