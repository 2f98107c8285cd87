"""Shared storage for checkpoints and intermediate tables.

The folder is accessible to all executors and outlives them, so its data survives executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Path of each table written by ``materialize``. Only these paths are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Tables materialized so far in the innermost ``scratch_tables`` block.
_SCRATCH_TABLES: ContextVar[list[DataFrame]] = ContextVar("scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/firmframe-{sc.applicationId}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet in the shared folder and read them back to truncate their lineage.

    This gives Spark accurate size statistics. ``checkpoint()`` would keep the original plan's size
    estimate, which each self-join in a loop squares until query planning stalls.
    """
    path = new_folder_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    _SCRATCH_TABLES.get([]).append(table)
    return table


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize the rows and compute the ``measure`` aggregate in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, measure.alias("value")))
    return table, observation.get["value"]


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. The tables must not be read again.

    Any other DataFrame, including one derived from a materialized table, is ignored.
    """
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            spark = table.sparkSession
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release all tables materialized in this block except those passed to the yielded function."""
    outer_tables = _SCRATCH_TABLES.get([])
    local_tables = []

    def retain(table: DataFrame) -> DataFrame:
        local_tables.remove(table)
        outer_tables.append(table)
        return table

    token = _SCRATCH_TABLES.set(local_tables)
    try:
        yield retain
    finally:
        _SCRATCH_TABLES.reset(token)
        release(*local_tables)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several outputs are written from it; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
