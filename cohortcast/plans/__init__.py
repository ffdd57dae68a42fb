"""The jobs. Each takes a session and a data folder, and returns its result as a DataFrame.

Where SQL can state a job's result, the `_sql` module beside it does so, in DuckDB's dialect.
"""
