"""Predefined queries over a folder of monitoring tables. Each is a function that takes ``(spark, data_dir)``.

Queries that write results use a new folder under ``spark.checkpoint.dir``. Each module has a matching
``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
