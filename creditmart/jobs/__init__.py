"""Idempotent batch jobs that read source tables and write to the datamart."""
