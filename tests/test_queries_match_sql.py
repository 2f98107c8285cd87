"""Check every query that has a SQL equivalent against DuckDB on the same tables."""

import pytest

from firmframe.plans import (
    companies_sql,
    lookups_sql,
    pages_sql,
    results_sql,
    streams_sql,
)
from firmframe.plans.catalog import named_queries
from tests.hostile_tables import FuzzTableGenerator
from tests.support import assert_matches_sql, settings

QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, name.upper()), id=name)
    for name, query in named_queries().items()
    for module in (lookups_sql, pages_sql, results_sql, companies_sql, streams_sql)
    if module.__name__ == f"{query.__module__}_sql" and hasattr(module, name.upper())
]


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    fuzz_dir = tmp_path_factory.mktemp("hostile")
    FuzzTableGenerator(seed=1).write(spark, fuzz_dir)
    return str(fuzz_dir)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_matches_sql_with_large_scale_plans(spark, at_scale, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_matches_sql_on_fuzzed_data_in_non_utc_time_zone(
    spark, hostile_dir, query, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(query(spark, hostile_dir), hostile_dir, sql)
