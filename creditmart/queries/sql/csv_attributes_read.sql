SELECT file_name, line_no, f[1] AS customer_id, f[2] AS customer_name, f[3] AS age, f[4] AS ssn,
       f[5] AS occupation, f[6] AS snapshot_date
FROM export_fields
WHERE source_name = 'attributes' AND len(f) = 6
  AND line_text <> 'customer_id,customer_name,age,ssn,occupation,snapshot_date'
