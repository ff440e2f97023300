"""Data sources and sinks: CSV files, topics, stored tables and databases."""
