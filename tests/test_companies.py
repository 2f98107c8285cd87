"""Tests for the company master table and its derived tables, using synthetic records."""

import random
import statistics
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error

from firmframe.jobs import publishing
from firmframe.operators import companies, contact_book, market, monitoring
from firmframe.operators.companies import get_valid_company_records
from firmframe.plans import companies as queries
from firmframe.plans import companies_sql
from firmframe.sources.result_csv import read_results_csv
from tests.support import at, create_df, result_rows, collect_rows, run_sql


@pytest.fixture
def codes(spark):
    rows = [
        ("0111", "farming", "Grain"),
        ("0400", "energy", "Gas"),
        ("2014", "industry", "Paint"),
    ]
    return create_df(spark, "activity_codes", rows)


def test_master_merge_handles_out_of_order_replayed_and_failed_loads(spark, tmp_path):
    results_df = result_rows(
        spark,
        {"pib": "1", "naziv": "Tie, lower id", "saved_at": at(days=1)},
        {"pib": "1.0", "saved_at": at(days=1)},
        {"pib": "00000001", "naziv": "Late and older"},
        {"pib": "x"},
    )
    master = publishing.CompanyMaster(spark, str(tmp_path))
    for load_filter in ("row_id IN (2, 4)", "row_id <> 2", "true"):
        master.merge(results_df.filter(load_filter))
    with pytest.raises(Exception, match="stopped"):
        master.merge(
            results_df.limit(1).withColumn(
                "naziv", raise_error("stopped").cast("string")
            )
        )
    assert collect_rows(
        master.companies.read(), "pib", "naziv", "row_id", "first_saved_at"
    ) == [("00000001", None, 2, at(minutes=3))]
    assert collect_rows(master.quarantine.read(), "row_id", "pib") == [(4, "x")]


def test_blank_fields_and_registration_walls_do_not_overwrite_values(spark):
    results_df = result_rows(
        spark,
        {"pib": "1", "naziv": "Old", "kd": "1"},
        {"pib": "1", "naziv": "", "kd": "2"},
        {"pib": "1", "naziv": "Registracija", "kd": "2025"},
        {"pib": "2", "naziv": "Registracija"},
    )
    coalesced_df = companies.coalesce_latest_values(
        get_valid_company_records(results_df)
    )
    assert collect_rows(coalesced_df, "naziv", "kd", "web", "n_rows") == [
        ("Old", "2", None, 2)
    ]


def test_reverting_to_earlier_values_creates_new_version(spark):
    names = [None, None, "a", "a", None]
    results_df = result_rows(spark, *({"pib": "1", "naziv": name} for name in names))
    history_df = companies.build_company_history(get_valid_company_records(results_df))
    assert collect_rows(
        history_df, "version", "naziv", "valid_from", "valid_to", "n_rows"
    ) == [
        (1, None, at(minutes=1), at(minutes=3), 2),
        (2, "a", at(minutes=3), at(minutes=5), 2),
        (3, None, at(minutes=5), None, 1),
    ]


def test_activity_code_validation(spark, codes):
    expected = {
        None: ("missing", None),
        "400": ("tax_id_prefix", None),
        "2014": ("listed", "Paint"),
        "111": ("lost_zero", "Grain"),
        "2015": ("year", None),
        "2100": ("unknown", None),
    }
    df = create_df(
        spark, "pib string, kd string", [("04000001", kd) for kd in expected]
    )
    actual = collect_rows(
        market.check_activity_codes(df, codes), "kd", "verdict", "title"
    )
    assert {kd: tuple(rest) for kd, *rest in actual} == expected


def test_publishing_overwrites_table_and_reports_unparseable_values(
    spark, codes, tmp_path
):
    for record in (
        {"pib": "1"},
        {"pib": "2", "kd": "111", "prihod": "n/a", "broj_zaposlenih": "3"},
    ):
        records_df = get_valid_company_records(result_rows(spark, record))
        published_df = publishing.publish_typed_companies(
            records_df, codes, str(tmp_path)
        )
    assert collect_rows(published_df) == [
        ("00000002", None, None, "111", "farming", None, 3, True)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/unreadable")) == [
        ("00000002", "prihod", "n/a")
    ]


def test_contact_export_overwrites_previous_export(spark, tmp_path):
    path = f"{tmp_path}/contacts"
    for phone in ("067/111-222", "68111222.0"):
        results_df = result_rows(
            spark, {"pib": "1", "telefon": phone}, {"pib": "2", "email": "nema"}
        )
        publishing.export_contact_list(get_valid_company_records(results_df), path)
    assert collect_rows(read_results_csv(spark, path)) == [
        ("00000001", None, None, None, "+38268111222")
    ]


def test_grouping_is_transitive_over_historical_contacts_and_ignores_boilerplate(spark):
    results_df = result_rows(
        spark,
        {"pib": "3", "email": "A@firma.invalid"},
        {"pib": "2", "email": "a@firma.invalid "},
        {"pib": "3", "telefon": "067 111 222"},
        {"pib": "1", "telefon": "+38267111222"},
        *({"pib": pib, "telefon": "020 000 100"} for pib in "345"),
    )
    groups_df = contact_book.group_companies_by_contact(
        get_valid_company_records(results_df), boilerplate_above=2
    )
    assert [(int(group), size) for _, group, size in collect_rows(groups_df)] == [
        *[(1, 3)] * 3,
        (4, 1),
        (5, 1),
    ]


def test_medians_are_exact_for_groups_spanning_slices(spark, at_scale):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(90)) for _ in range(size)] for size in (1, 2, 7, 300)
    }
    df = create_df(
        spark, "size int, value double", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (size, statistics.median_low(v), statistics.median_high(v))
        for size, v in groups.items()
    ]
    assert collect_rows(market.compute_median_bounds(df, "size", "value")) == expected


def assert_ranks_within_tolerance(quantiles, revenues_by_sector):
    assert len(quantiles) == 6 * len(revenues_by_sector)
    for sector, percentile, n_companies, revenue in quantiles:
        revenues = revenues_by_sector[sector]
        min_rank = bisect_left(revenues, revenue) + 1
        max_rank = bisect_right(revenues, revenue)
        tolerance = 1 + 0.005 * len(revenues)
        assert n_companies == len(revenues)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(revenues) * percentile / 100
            <= max_rank + tolerance
        )


def test_revenue_quantiles_are_within_tolerance_of_reference_sql(spark, data_dir):
    exact = run_sql(data_dir, companies_sql.SORTED_SECTOR_REVENUES).to_pydict()
    quantiles = collect_rows(queries.approx_revenue_quantiles(spark, data_dir))
    assert_ranks_within_tolerance(
        quantiles, dict(zip(exact["sector"], exact["revenues"]))
    )


def test_revenue_quantiles_handle_large_groups_and_extreme_values(spark):
    revenues = {
        "many": [Decimal(n * n - 500) / 100 for n in range(30_000)],
        "huge": [Decimal("999999999999999.01")],
    }
    rows = [(sector, revenue) for sector in revenues for revenue in revenues[sector]]
    df = create_df(spark, "sector string, revenue decimal(18,2)", rows)
    assert_ranks_within_tolerance(
        collect_rows(market.compute_revenue_quantiles(df)), revenues
    )


def test_distinct_coverage_is_within_tolerance_of_reference_sql(spark, data_dir):
    exact = (
        run_sql(data_dir, companies_sql.EXACT_DISTINCT_COVERAGE)
        .sort_by("month")
        .to_pylist()
    )
    estimated = collect_rows(queries.approx_distinct_coverage(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (month["month"], month["n_rows"]) for month in exact
    ]
    for row, month in zip(estimated, exact):
        assert row[2:] == pytest.approx(tuple(month.values())[2:], rel=0.05, abs=2)


def test_distinct_coverage_is_accurate_beyond_sketch_size_and_ignores_duplicates(spark):
    null_string = lit(None).cast("string")
    results_df = spark.range(150_000).select(
        col("id").cast("string").alias("pib"),
        lit(at()).alias("saved_at"),
        *(null_string.alias(name) for name in ("naziv", "email", "telefon", "kd")),
    )
    (baseline,) = collect_rows(monitoring.estimate_distinct_coverage(results_df))
    (with_duplicates,) = collect_rows(
        monitoring.estimate_distinct_coverage(
            results_df.union(results_df).repartition(3)
        )
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((150_000, 0, 0, 150_000), rel=0.05)
    )
