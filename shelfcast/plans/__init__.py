"""Predefined jobs. Each takes a SparkSession and a source data directory and returns a DataFrame.

Jobs that write output accept an ``output_dir`` and overwrite any previous results there. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
