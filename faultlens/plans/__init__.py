"""Predefined queries. Each takes ``(spark, data_dir)``, reads the Parquet tables there and returns a DataFrame.

Queries that write data use a scratch directory under ``spark.checkpoint.dir``. Each module has a matching
``*_sql.py`` with equivalent DuckDB SQL, and the tests compare their results.
"""
