WITH changes AS (
    SELECT * FROM attribute_versions
    WHERE customer_id IS NOT NULL
    QUALIFY [customer_name, age, ssn, occupation] IS DISTINCT FROM
        lag([customer_name, age, ssn, occupation]) OVER (PARTITION BY customer_id ORDER BY snapshot_date))
SELECT customer_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, snapshot_date AS valid_from,
       lead(snapshot_date) OVER in_order AS valid_to, customer_name, age, ssn, occupation
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY snapshot_date)
