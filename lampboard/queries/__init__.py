"""Predefined queries: functions of ``(spark, data_dir)`` that read a folder of landed tables.

They run in non-strict mode and write only to a new folder under ``spark.checkpoint.dir``. The
``sql`` folder holds equivalent DuckDB queries, which the tests use as reference implementations.
"""
