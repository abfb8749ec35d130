"""Data quality checks for invalid responses, stale lookups and inconsistent tables."""
