-- One dated version of personal details per customer and day.
SELECT * EXCLUDE precedence FROM typed_attributes WHERE precedence = 1 AND snapshot_date IS NOT NULL
