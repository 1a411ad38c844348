"""Warehouse models and the jobs that load, build and update them."""
