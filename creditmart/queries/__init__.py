"""Predefined queries that run each job and report against a source data directory.

Each function takes `(spark, data_dir)` and returns a DataFrame, using the default run dates in
`inputs`. Queries that write tables use a scratch datamart under `spark.checkpoint.dir`; use
`creditmart.jobs` to maintain your own datamart. The `sql` package holds the equivalent SQL.
"""
