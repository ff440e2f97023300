"""Column expressions for value parsing, CSV and JSON handling, policy rating and shared metrics."""
