"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from firmframe.operators import joins, lookup, pages
from firmframe.operators.extraction import with_profile_fields
from firmframe.operators.keys import clean_keys
from firmframe.plans.catalog import named_queries
from firmframe.sources.tables import read_table
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, name_pattern):
    """Return the descriptions of the plan nodes whose name matches the pattern."""
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "name",
    ["first_profile_link", "match_city", "contact_candidates", "extraction_drift"],
)
def test_pages_are_parsed_once_without_shuffling_html(spark, data_dir, plan_of, name):
    plan = plan_of(named_queries()[name](spark, data_dir))
    assert len(find_plan_nodes(plan, "MapInArrow")) == 1
    assert find_plan_nodes(plan, "Exchange")
    assert not any("html#" in shuffle for shuffle in find_plan_nodes(plan, "Exchange"))
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["cleaning_changes", "preview_results", "validate_result_files"]
)
def test_row_level_queries_do_not_shuffle(spark, data_dir, plan_of, name):
    assert "Exchange" not in plan_of(named_queries()[name](spark, data_dir))


def test_scan_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(named_queries()["check_activity_codes"](spark, data_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,saved_at:timestamp,pib:string,kd:string>"
        in plan
    )


def test_top_companies_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(named_queries()["top_companies"](spark, data_dir))
    assert any(
        "Partial" in limit for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )


def test_saturated_and_partitioned_bitmaps_select_same_captures(
    spark, data_dir, plan_of, monkeypatch
):
    captures_df = read_table(spark, data_dir, "page_captures")
    urls_df = captures_df.select("url").filter("url LIKE '%a'").distinct()
    expected = collect_rows(
        with_profile_fields(pages.get_latest_captures(captures_df, urls_df))
    )
    assert len(expected) == urls_df.count() > 0
    assert (
        collect_rows(
            pages.read_latest_captures(captures_df, with_profile_fields, urls_df)
        )
        == expected
    )

    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    assert (
        collect_rows(
            pages.read_latest_captures(captures_df, with_profile_fields, urls_df)
        )
        == expected
    )

    monkeypatch.setattr(joins, "_BITMAP_INPUT_BYTES", 1)
    partitioned_df = pages.read_latest_captures(
        captures_df, with_profile_fields, urls_df
    )
    assert len(find_plan_nodes(plan_of(partitioned_df), "BroadcastExchange")) == 16
    assert "GreaterThanOrEqual(page_id" in plan_of(partitioned_df)
    assert collect_rows(partitioned_df) == expected


def test_large_lookup_never_sorts_or_shuffles_html(
    spark, data_dir, plan_of, monkeypatch
):
    materialize, plans = lookup.materialize, []
    monkeypatch.setattr(
        lookup, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    monkeypatch.setattr(joins, "_BITMAP_INPUT_BYTES", 1)
    keys_df = lookup.get_distinct_keys(
        clean_keys(read_table(spark, data_dir, "key_lines"))
    )
    plans.append(
        plan_of(
            lookup.look_up_fields(keys_df, read_table(spark, data_dir, "page_captures"))
        )
    )
    assert [len(find_plan_nodes(plan, "MapInArrow")) for plan in plans] == [1, 1]
    assert not any(
        "html#" in node
        for plan in plans
        for node in find_plan_nodes(plan, "(?:Sort|Exchange)")
    )
