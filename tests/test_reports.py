"""Tests for reports on small synthetic datasets, with hand-computed results and boundary values."""

from decimal import Decimal

import pytest

from firmframe.operators import market
from firmframe.plans.catalog import named_queries
from tests.support import (
    SITE_URL,
    at,
    captures,
    create_df,
    make_profile_capture,
    result_rows,
    collect_rows,
    search,
)

TYPED_COMPANY_SCHEMA = "pib string, naziv string, sector string, grad string, revenue decimal(18,2), employees int"
SIGNUP_WALL_URL = f"{SITE_URL}/registracija"
ALFA, BETA, GAMA, DELTA, LOST, UNASKED = (f"0200000{n}" for n in range(1, 7))


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("reports")
    raw_keys = [
        (1, ALFA),
        (1, " "),
        (1, BETA),
        (2, GAMA),
        (1, f"{ALFA} "),
        (1, DELTA),
        (2, LOST),
        (3, ""),
    ]
    lines = [
        (n, file_id, at(hours=-n), value)
        for n, (file_id, value) in enumerate(raw_keys, 1)
    ]
    tables = {
        "key_lines": create_df(spark, "key_lines", lines),
        "page_captures": captures(
            spark,
            search(ALFA, "alfa"),
            search(BETA, "alfa"),
            search(GAMA, "gama"),
            search(DELTA, "delta"),
            make_profile_capture(
                "alfa",
                f"<h1>Žito</h1> KD 4711 PIB {ALFA} <!-- {BETA} -->"
                + search("", *"zz")["html"],
            ),
            make_profile_capture(
                "gama",
                "<h1>Registracija</h1><a href=/firma/alfa>",
                final_url=SIGNUP_WALL_URL,
            ),
            make_profile_capture("delta", None),
            make_profile_capture(
                "z",
                "<a href=/firma/z></a><a href='/firma/z#top'></a><a href=/firma/gama>",
            ),
        ),
        "result_rows": result_rows(
            spark,
            {"pib": "2000001.0", "naziv": "Žito", "kd": "4711.0"},
            {"pib": BETA, "naziv": "Beta", "kd": "4711.0.0", "grad": " "},
            {"pib": UNASKED, "run_id": 2, "naziv": "", "web": "č.invalid"},
            {"pib": "", "run_id": 2, "kd": "47.01", "telefon": ".0"},
        ),
        "pages": create_df(
            spark,
            "pages",
            [
                (1, None, "<h2>Alfa</h2> noreply@a.invalid test@a.invalid 020 111 222"),
                (2, None, None),
            ],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return lambda name, *columns: collect_rows(
        named_queries()[name](spark, str(tables_dir)), *columns
    )


def run_named_query(spark, tables_dir, query_name, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return collect_rows(named_queries()[query_name](spark, str(tables_dir)))


def test_counts_keys_and_outcomes(report):
    assert report("count_rows") == [(6, 4)]
    assert report("run_summary") == [
        (1, 5, 4, 3, 0, 1, 0),
        (2, 2, 2, 1, 1, 0, 1),
        (3, 1, 0, 0, 0, 0, 0),
    ]


def test_running_saved_count_follows_line_order_and_skips_blank_lines(report):
    assert report("running_saved", "file_id", "line_id", "seq", "saved_so_far") == [
        (1, 1, 1, 1),
        (1, 3, 2, 2),
        (1, 5, 3, 3),
        (1, 6, 4, 3),
        (2, 4, 1, 1),
        (2, 7, 2, 1),
    ]


def test_key_in_html_comment_does_not_count_as_profile_match(report):
    assert report("wrong_profile_matches") == [
        (BETA, f"{SITE_URL}/firma/alfa", 5, False, 1, 2),
        (GAMA, f"{SITE_URL}/firma/gama", 6, True, 1, 1),
    ]


def test_capture_gaps_reports_failed_blocked_and_missing_pages(report):
    assert report("capture_gaps") == [
        ("profile", f"{SITE_URL}/firma/delta", "failed", 1, 1, at(hours=-6)),
        ("profile", f"{SITE_URL}/firma/gama", "blocked", 1, 1, at(hours=-4)),
        ("search", f"{SITE_URL}/pretraga?n={LOST}", "missing", 1, 1, at(hours=-7)),
    ]


def test_reconciles_fresh_and_stored_records_after_cleaning(report):
    assert report("reconcile_results") == [
        (ALFA, "same", None),
        (BETA, "changed", "naziv,kd,grad"),
        (GAMA, "only_fresh", None),
        (UNASKED, "only_stored", None),
    ]


def test_run_quality_counts_whitespace_as_populated_and_website_only_record_as_empty(
    report,
):
    assert report("run_quality") == [
        (1, 2, *(2, 2, 0, 0, 2, 0, 0, 1), 0, *(1, 0, 2, 1)),
        (2, 2, *(1, 0, 0, 1, 1, 0, 0, 0), 1, *(0, 1, 1, 0)),
    ]


def test_cleaning_audit_lists_changed_or_still_flagged_cells(report):
    assert report("cleaning_changes") == [
        (1, "kd", "4711.0", "4711", True, False),
        (1, "naziv", "Žito", "Zito", True, False),
        (1, "pib", "2000001.0", ALFA, True, False),
        (2, "kd", "4711.0.0", "4711.0", True, True),
        (3, "web", "č.invalid", "c.invalid", True, False),
        (4, "kd", "47.01", "47.01", False, True),
        (4, "telefon", ".0", None, True, False),
    ]


def test_profile_links_exclude_unusable_source_pages_and_self_links(report):
    assert [
        (src.split("/")[-1], dst.split("/")[-1], *rest)
        for src, dst, *rest in report("profile_links")
    ] == [
        ("alfa", "z", 2, True),
        ("z", "gama", 1, False),
        ("z", "z#top", 1, False),
    ]


def test_other_sites_exclude_only_noreply_emails(report):
    assert report("extract_other_sites") == [
        (1, None, "Alfa", "test@a.invalid", "020 111 222"),
        (2, None, None, None, None),
    ]


def test_contact_on_exactly_one_percent_of_urls_is_frequent(spark, tmp_path):
    texts = ["test@a.invalid b@a.invalid b@a.invalid", "test@a.invalid", *[None] * 198]
    captures_df = captures(
        spark,
        make_profile_capture(199, "b@a.invalid"),
        *(make_profile_capture(n, text) for n, text in enumerate(texts)),
    )
    actual = run_named_query(
        spark, tmp_path, "frequent_page_contacts", page_captures=captures_df
    )
    assert actual == [("email", "test@a.invalid", 2, True)]


def test_contact_shared_by_more_than_twenty_companies_is_boilerplate(spark, tmp_path):
    records_df = result_rows(
        spark,
        *(
            {"pib": str(n), "email": "A@b.invalid", "telefon": "067 111 222"}
            for n in range(1, 21)
        ),
        {"pib": "21", "email": "own@b.invalid", "telefon": "+38267111222"},
        {"pib": "21", "email": "own@b.invalid"},
        {"pib": "1", "email": "a@B.invalid"},
        {"pib": "none", "email": "a@b.invalid"},
    )
    assert run_named_query(
        spark, tmp_path, "shared_contacts", result_rows=records_df
    ) == [
        ("email", "a@b.invalid", 20, 21, "00000001", False),
        ("phone", "+38267111222", 21, 21, "00000001", True),
    ]


def test_totals_include_null_groups_and_negative_revenues(spark):
    companies = [
        ("1", None, "S", "BAR", Decimal("10.01"), 1),
        ("2", None, "S", None, Decimal("-0.02"), None),
        ("3", None, None, "BAR", None, 4),
    ]
    assert collect_rows(
        market.city_sector_totals(create_df(spark, TYPED_COMPANY_SCHEMA, companies))
    ) == [
        ("all", "*", "*", 3, 2, Decimal("9.99"), 5),
        ("city", "", "*", 1, 1, Decimal("-0.02"), None),
        ("city", "BAR", "*", 2, 1, Decimal("10.01"), 5),
        ("city_sector", "", "S", 1, 1, Decimal("-0.02"), None),
        ("city_sector", "BAR", "", 1, 0, None, 4),
        ("city_sector", "BAR", "S", 1, 1, Decimal("10.01"), 1),
        ("sector", "*", "", 1, 0, None, 4),
        ("sector", "*", "S", 2, 2, Decimal("9.99"), 1),
    ]


def test_tied_company_outside_top_ten_counts_toward_market_total(spark):
    revenues = [*[5] * 10, 50, 0, -50]
    companies = [
        (f"{n:02}", None, "S", "BAR", Decimal(revenue), 1)
        for n, revenue in enumerate(revenues)
    ]
    top_companies = collect_rows(
        market.top_companies(create_df(spark, TYPED_COMPANY_SCHEMA, companies)),
        "place",
        "pib",
        "share",
    )
    assert top_companies == [
        (1, "10", 0.5),
        *((n + 2, f"{n:02}", 0.05) for n in range(9)),
    ]


def test_exactly_twenty_times_or_one_twentieth_of_median_is_not_an_outlier(spark):
    cent = Decimal("0.01")
    companies = []
    expected = []
    for headcount in [*range(1, 40), 999_999_999]:
        median = Decimal(1000 + headcount if headcount < 40 else 4 * 10**14)
        high, low = median * 20, median / 20
        revenues = [low - cent, low, median - cent, median + cent, high, high + cent]
        companies += [
            (str(n), None, str(headcount), None, revenue, headcount)
            for n, revenue in enumerate(revenues)
        ]
        expected += [(headcount, "0", "low"), (headcount, "5", "high")]
    outliers_df = market.revenue_outliers(
        create_df(spark, TYPED_COMPANY_SCHEMA, companies)
    )
    assert collect_rows(outliers_df, "employees", "pib", "direction") == expected
