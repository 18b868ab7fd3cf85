"""Named jobs: each reads a folder of tables and returns (and, where the job
persists something, first writes) a DataFrame.

Every job here takes ``(spark, tables_dir)``. Module-level ``*_SQL`` constants
state what some jobs return as DuckDB SQL over the same tables; the test suite
compares the two.
"""
