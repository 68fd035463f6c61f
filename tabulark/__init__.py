"""Load, clean, profile and model tabular data on Spark."""

__version__ = "0.1.0"
