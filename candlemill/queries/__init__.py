"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job use a scratch warehouse in the session's checkpoint directory, so the inputs are never modified.
The `sql` directory holds DuckDB reference implementations of most queries, which the tests use for expected results.
"""
