"""Data quality checks and audits for the source tables, tariff and fact table."""
