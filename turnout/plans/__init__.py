"""Predefined plans that run over a directory of tables (see ``sources.dataset``).

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that run a job give it a new
directory under ``spark.checkpoint.dir``, then read back and return its output.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
