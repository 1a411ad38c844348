"""Defect injection for verifying that the data quality checks detect known errors."""
