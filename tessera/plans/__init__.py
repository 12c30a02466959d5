"""End-to-end jobs, one module per data family.

Every public job is a function of ``(spark, data_dir)`` that reads its input
tables from ``data_dir`` and returns a DataFrame.  Modules also hold the check
SQL (DuckDB dialect) that states what a job returns, used by the tests.
"""
