"""Duplicate client detection: multiple records per ID, and multiple IDs per person."""
