"""Jobs: compositions of sources, operators and sinks.

Each job function takes a SparkSession and the folder holding the fare
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Module-level
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test-suite checks the jobs against them with DuckDB.
"""
