"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the tables of :mod:`tallyhouse.sources.tables` and is read-only. Jobs that write
output use a new directory under ``spark.checkpoint.dir``, or resume from their last run if given a
``work_dir``. Each module has a ``_sql`` counterpart with reference queries in plain DuckDB SQL, and
the tests compare their results.
"""
