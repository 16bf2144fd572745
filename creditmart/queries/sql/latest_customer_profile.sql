SELECT customer_id, snapshot_date AS attributes_date, occupation, f.* EXCLUDE customer_id
FROM customer_attributes_upsert
FULL JOIN (SELECT * FROM credit_summaries
           QUALIFY financials_date = max(financials_date) OVER (PARTITION BY customer_id)) f
USING (customer_id)
