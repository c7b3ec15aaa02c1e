"""Job entry points, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables defined in ``sources.tables`` and is treated as read-only.
Jobs that write use a temporary warehouse in scratch space. Companion ``*_sql`` modules provide
equivalent DuckDB queries, which the tests use as reference implementations.
"""
