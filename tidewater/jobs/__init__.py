"""Named jobs.

Each job is a function ``job(spark, root, **params) -> DataFrame`` that reads
the raw tables under ``root`` and returns its result lazily.  Next to the
jobs whose result can be stated in plain SQL sits that SQL (DuckDB dialect,
over views named like the raw tables); the test suite runs both and compares
them.
"""
