"""Training, tuning, evaluation and persistence of default risk models with Spark MLlib."""
