"""Data quality checks on deliveries and stored layers: pre-load validation, constraint audits and revenue impact."""
