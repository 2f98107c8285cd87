"""Verify that the skew-handling operators match naive results and distribute work across partitions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from firmframe.operators import joins
from firmframe.operators.frames import split_by_range
from firmframe.operators.ordered import GroupOrder
from firmframe.operators.sizing import is_small
from firmframe.operators.timeline import (
    to_single_record_sessions,
    combine_sessions,
    join_first_capture_after,
)
from tests.support import at, create_df, result_rows, collect_rows

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 400 + [None] * 150 + [f"k{n % 25}" for n in range(50)]
    return create_df(spark, "id int, key string", list(enumerate(keys)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, skewed, how):
    right_df = create_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)]
    )
    joined_df = joins.salted_join(
        skewed, right_df, "key", ["id"], how, rows_per_shard=10
    )
    assert not is_small(skewed)
    assert collect_rows(joined_df) == collect_rows(skewed.join(right_df, "key", how))
    hot_rows_per_partition = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == "hot")
    )
    assert max(n_hot for _, n_hot in collect_rows(hot_rows_per_partition)) < 400


def test_prefilter_has_no_false_negatives_when_bitmap_is_saturated(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 5)
    assert collect_rows(joins.prefilter(df, keys_df, "id")) == collect_rows(keys_df)
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 8)
    assert set(collect_rows(keys_df)) < set(
        collect_rows(joins.prefilter(df, keys_df, "id"))
    )


def test_running_totals_and_previous_values_carry_across_slices(spark):
    rng = random.Random(1)
    groups = ["a"] * 20 + ["hot"] * 300 + ["z"] * 20
    rows = [
        (group, n, n if n % 170 in (3, 25) else None) for n, group in enumerate(groups)
    ]
    order = GroupOrder("group", ["n"])
    shuffled_rows = rng.sample(rows, len(rows))
    sliced_df = order.slice(
        create_df(spark, "group string, n int, value int", shuffled_rows)
    )
    result = order.with_running_totals(
        order.with_previous(sliced_df, "previous", col("value")), total=col("n")
    )

    totals = defaultdict(int)
    last_non_null = {}
    expected = []
    for group, n, value in rows:
        totals[group] += n
        expected.append((n, totals[group], last_non_null.get(group)))
        last_non_null[group] = value or last_non_null.get(group)
    assert collect_rows(result, "n", "total", "previous") == expected
    assert sliced_df.filter("group = 'hot'").select("_slice").distinct().count() == 4


@pytest.mark.parametrize(
    "values", [[], [5], [-(2**63), 0, 2**63 - 1], [1, 1, 2, 3, 4, 5, 9]]
)
def test_split_by_range_includes_each_row_exactly_once(spark, values):
    splits = split_by_range(
        create_df(spark, "n long", [(n,) for n in values]), "n", parts=3
    )
    assert [n for split in splits for (n,) in collect_rows(split)] == values


def test_join_first_capture_after_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_events(count):
        keys = rng.choices(["hot", "a", "b"], [8, 1, 1], k=count)
        return [
            (n - 5, key, at(hours=8 * rng.randrange(60))) for n, key in enumerate(keys)
        ]

    lines = generate_events(200)
    searches = generate_events(40)
    joined_df = join_first_capture_after(
        create_df(spark, "line_id long, pib string, queued_at timestamp", lines),
        create_df(
            spark, "page_id long, pib string, captured_at timestamp", searches * 2
        ),
    )

    def find_expected_page_id(key, queued_at):
        candidates = (
            ((t - queued_at).total_seconds(), page_id)
            for page_id, k, t in searches
            if k == key
        )
        return min(
            (candidate for candidate in candidates if 0 <= candidate[0] <= 86_400),
            default=(None, None),
        )[1]

    assert collect_rows(joined_df, "line_id", "page_id") == [
        (n, find_expected_page_id(key, t)) for n, key, t in lines
    ]


def test_gap_equal_to_timeout_does_not_split_session(spark):
    timestamps = [
        at(),
        at(),
        at(minutes=30),
        at(minutes=60, microseconds=1),
        at(minutes=89),
    ]
    results = result_rows(
        spark, *({"saved_at": timestamp} for timestamp in timestamps), {"run_id": 2}
    )
    assert collect_rows(combine_sessions(to_single_record_sessions(results))) == [
        (1, timestamps[0], timestamps[2], 3),
        (1, timestamps[3], timestamps[4], 2),
        (2, at(minutes=6), at(minutes=6), 1),
    ]
