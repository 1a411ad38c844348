"""Readers and writers for Parquet inputs, CSV files, the rate feed and warehouse tables."""
