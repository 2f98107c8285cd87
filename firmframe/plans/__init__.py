"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries backed by a job that writes data run it in a new directory under ``spark.checkpoint.dir`` and
return the written output. Each ``*_sql`` module provides equivalent DuckDB SQL for its companion
module, which the tests use as an independent reference implementation.
"""
