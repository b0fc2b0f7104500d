"""Built-in queries: each takes a SparkSession and a data directory and returns a DataFrame.

Where a query can be expressed in plain SQL, a `*_SQL` constant next to the function holds the DuckDB
equivalent. It is an independent reference implementation, and the tests compare the two.
"""
