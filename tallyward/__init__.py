"""A wealth management data warehouse on Spark: raw file ingestion, data modeling and data quality checks."""

__version__ = "0.1.0"
