SELECT table_name, snapshot_date, count(*) FILTER (NOT expected) AS row_count,
       if(bool_or(expected), 1, 0) AS is_run_date
FROM (SELECT table_name, snapshot_date, false AS expected FROM source_keys
      UNION ALL
      SELECT unnest(['loan_ledger', 'clickstream', 'customer_attributes', 'customer_financials']),
             run_date, true FROM run_calendar)
WHERE snapshot_date IS NOT NULL
GROUP BY ALL
