WITH visits AS (
    SELECT *, list_value(UNPACK(coalesce(COLUMNS('^fe_'), '-Infinity'::DOUBLE))) AS measures
    FROM typed_clickstream
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY measures DESC) = 1)
SELECT loan_id, l.customer_id, loan_start_date, l.snapshot_date, if(dpd >= 30, 1, 0) AS label,
       a.snapshot_date AS attributes_date, occupation, f.* EXCLUDE customer_id,
       c.snapshot_date AS clickstream_date,
       c.* EXCLUDE (customer_id, snapshot_date, measures)
FROM (SELECT * FROM silver_ledger WHERE mob = 6) l
ASOF LEFT JOIN attribute_versions a ON a.customer_id = l.customer_id AND a.snapshot_date <= loan_start_date
ASOF LEFT JOIN credit_summaries f ON f.customer_id = l.customer_id AND financials_date <= loan_start_date
ASOF LEFT JOIN visits c ON c.customer_id = l.customer_id AND c.snapshot_date <= loan_start_date
