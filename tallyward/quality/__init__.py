"""Data quality: declarative checks, check history, and audits that diagnose failures."""
