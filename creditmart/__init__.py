"""A credit-risk datamart on Spark: label store, feature stores, audits and a loan default model."""
