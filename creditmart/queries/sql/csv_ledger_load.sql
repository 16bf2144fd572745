WITH lines AS (
    SELECT file_name, line_no, CASE WHEN len(f) = 11 THEN f END AS f
    FROM export_fields
    WHERE source_name = 'ledger'
      AND line_text <> (SELECT string_agg(column_name, ',') FROM (DESCRIBE loan_ledger))),
typed AS (
    SELECT *, f[1] AS loan_id, f[2] AS customer_id, {date f[3]} AS loan_start_date,
           {integer f[4]} AS tenure, {integer f[5]} AS installment_num, {number f[6]} AS loan_amt,
           {number f[7]} AS due_amt, {number f[8]} AS paid_amt, {number f[9]} AS overdue_amt,
           {number f[10]} AS balance, {date f[11]} AS snapshot_date
    FROM lines)
SELECT file_name, line_no,
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN list_count(f) > list_count(typed_values) THEN 'bad_value'
            ELSE 'ok' END AS status,
       * EXCLUDE (file_name, line_no, f, typed_values)
FROM (SELECT *, list_value(UNPACK(CAST(COLUMNS(* EXCLUDE (file_name, line_no, f)) AS VARCHAR)))
                    AS typed_values
      FROM typed)
