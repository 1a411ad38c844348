"""Market data: gap filling and data quality checks for price and exchange rate time series."""
