"""Entry points for every job and report, each taking ``(spark, data_dir)`` and running on a dataset directory.

These functions only pass input tables to the logic in the other packages. Each module has a companion ``*_sql``
module with equivalent DuckDB queries, which the tests use as reference implementations.
"""
