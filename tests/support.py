"""Test DataFrame builders and order-insensitive comparisons. All data is synthetic."""

import threading
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmframe.schemas import TABLES

SITE_URL = "https://registry.invalid"
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(**offset):
    return START_TIME + timedelta(**offset)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing columns default to null."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def captures(spark, *pages):
    """Create a ``page_captures`` DataFrame in input order, with timestamps one minute apart by default."""
    rows = [
        {"page_id": n, "captured_at": at(minutes=n), **page}
        for n, page in enumerate(pages, 1)
    ]
    return create_df(spark, "page_captures", rows)


def search(key, *slugs, **columns):
    links = "".join(f'<a href="/firma/{slug}">{slug}</a>' for slug in slugs)
    return {
        "url": f"{SITE_URL}/pretraga?n={key}",
        "html": f"<h2>Rezultati</h2>{links}",
        **columns,
    }


def make_profile_capture(slug, html, **columns):
    return {"url": f"{SITE_URL}/firma/{slug}", "html": html, **columns}


def key_lines(spark, *values):
    return create_df(
        spark, "key_lines", [(n, 1, at(minutes=n), v) for n, v in enumerate(values, 1)]
    )


def result_rows(spark, *records):
    """Create a single-run ``result_rows`` DataFrame in input order, with timestamps one minute apart by default."""
    rows = [
        {"row_id": n, "run_id": 1, "saved_at": at(minutes=n), **record}
        for n, record in enumerate(records, 1)
    ]
    return create_df(spark, "result_rows", rows)


def evaluate_rule(spark, rule, inputs):
    """Apply the rule to each input (a string or a tuple of strings) and return the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    column_names = [f"c{n}" for n in range(len(rows[0]))]
    df = create_df(spark, ", ".join(f"{name} string" for name in column_names), rows)
    return [row[0] for row in df.select(rule(*map(col, column_names))).collect()]


def collect_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def losing_shuffles(spark):
    """Simulate losing all shuffle output up to three times, one below Spark's stage attempt limit."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(3):
            if not stop_event.wait(timeout=1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def run_sql(data_dir, sql):
    return _get_connection(str(data_dir)).sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_counts, expected_counts = (
        Counter(map(_round_floats, _to_tuples(table))) for table in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


@cache
def _get_connection(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _round_floats(row):
    return tuple(
        f"{value:.11g}" if isinstance(value, float) else value for value in row
    )
