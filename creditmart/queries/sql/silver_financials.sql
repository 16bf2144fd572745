SELECT c.* EXCLUDE credit_history_months, processing_date, credit_history_months
FROM bronze_financials b JOIN cleaned_financial_versions c
  ON b.customer_id IS NOT DISTINCT FROM c.customer_id AND b.snapshot_date = c.snapshot_date
