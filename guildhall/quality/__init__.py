"""Data quality checks, load monitoring, join audits and migration validation."""
