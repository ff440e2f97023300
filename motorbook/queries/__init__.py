"""Jobs and reports exposed as functions that take a SparkSession and a warehouse directory.

Each query reads tables from ``sources.warehouse`` and returns a DataFrame. Jobs that need files,
topics or serving tables run end to end on temporary copies, so the warehouse is never modified.

If a query can be expressed in SQL, the adjacent ``NAME_SQL`` constant holds its DuckDB equivalent.
This is an independent reference implementation of the rules, and the tests compare the two.
"""
