"""Verify that results remain correct when shuffle output is lost mid-query, simulating executor loss."""

import pytest

from firmframe.plans import lookups, lookups_sql, pages, pages_sql
from tests.support import assert_matches_sql, losing_shuffles


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(lookups.running_saved, lookups_sql.RUNNING_SAVED, id="slices"),
        pytest.param(
            pages.resolve_moved_profiles, pages_sql.RESOLVE_MOVED_PROFILES, id="loop"
        ),
    ],
)
def test_results_match_sql_after_shuffle_output_loss(
    spark, at_scale, data_dir, query, sql
):
    with losing_shuffles(spark):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)
