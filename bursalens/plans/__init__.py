"""Named queries. Each takes a SparkSession and the landing directory, and returns a DataFrame.

A query that runs a job creates a new target on shared storage and returns the job's output.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
