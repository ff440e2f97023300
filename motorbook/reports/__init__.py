"""Read-only reports on data quality, the policy portfolio and its claims."""
