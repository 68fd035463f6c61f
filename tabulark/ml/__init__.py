"""Feature encoding and model training, tuning and evaluation with Spark ML."""
