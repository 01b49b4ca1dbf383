"""Model selection, fitting, tuning and validation with Spark ML."""
