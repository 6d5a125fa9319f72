"""Data quality checks and audits for deliveries and the loaded warehouse."""
