"""Table definitions, expressed as lazy query plans over their inputs.

The run date is a column rather than a loop variable, so monthly runs and backfills share one plan.
"""
