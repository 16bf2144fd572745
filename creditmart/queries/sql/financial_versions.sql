-- One dated credit profile per customer and day.
SELECT * EXCLUDE precedence FROM typed_financials WHERE precedence = 1 AND snapshot_date IS NOT NULL
