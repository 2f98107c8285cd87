import random
import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from firmframe import DEFAULT_RULES
from firmframe.jobs import loading
from firmframe.operators import extraction, monitoring, pages, places
from tests.support import (
    SITE_URL,
    at,
    captures,
    create_df,
    make_profile_capture,
    collect_rows,
    settings,
)
from tests.test_markup import parse_blocks, parse_headings

BLOCK = "<div class=qanda-body>"
BOLD = "<span class=text-bold>"
ELEMENT_COLUMNS = ("page_id", "naziv", "prihod", "broj_zaposlenih", "grad")

# Profile page for a fictional company.
FULL_PAGE = """<h2>REZULTATI pretrage</h2><h3> DOO </h3><h1>\n Đuro "Čelik" </h1><h1>Other</h1>
<p>PIB 02000001, KD: 0111</p> <p>noreply@firma.invalid Info@Firma.invalid</p>
<p>020-111-222 / +382 67 123 456</p>
<div class="qanda-body">Prihod <span class="text-bold">nema</span></div>
<div class="qanda-body">Prihod, zaposlenih <span class="text-bold">1.234,5</span></div>
<div class="qanda-body">Raniji prihod <span class="text-bold">9</span>, adresa Nikšić</div>"""
FULL_RECORD = (
    'Đuro "Čelik"',
    "Info@Firma.invalid",
    "+382 67 123 456",
    "0111",
    "1234.5",
    "1",
    "NIKŠIĆ",
)


def test_extracts_one_record_per_successful_capture_and_counts_failures(
    spark, tmp_path
):
    captures_df = captures(
        spark,
        make_profile_capture("a", FULL_PAGE),
        make_profile_capture("b", ""),
        make_profile_capture("c", None),
    )
    profiles, n_failed = loading.extract_profiles(
        captures_df.union(captures_df), f"{tmp_path}/profiles"
    )
    assert collect_rows(profiles.drop("url")) == [(1, *FULL_RECORD), (2, *[None] * 7)]
    assert n_failed == 1


def test_extracts_large_pages_with_unclosed_elements_within_time_limit(spark):
    # Intentionally malformed pages; in each, only an element near the end matches the extraction rules.
    captures_df = captures(
        spark,
        make_profile_capture("a", FULL_PAGE),
        make_profile_capture("b", "<h2>Firma d.o.o. " * 60_000 + "Rezultati <h3>Alfa"),
        make_profile_capture(
            "c", f"{BLOCK}{BOLD}1" * 22_000 + " zaposlenih, adresa Kotor"
        ),
        make_profile_capture(
            "d", f"{BLOCK}{BOLD}cca.</span>" * 18_000 + f"{BLOCK}Prihod {BOLD}1.234,5"
        ),
    )
    start_time = time.monotonic()
    assert collect_rows(extraction.extract_profiles(captures_df), *ELEMENT_COLUMNS)[
        1:
    ] == [
        (2, "Alfa", None, None, None),
        (3, None, None, "11111", "KOTOR"),
        (4, None, "1234.5", None, None),
    ]
    assert time.monotonic() - start_time < 30


def test_nested_element_extraction_matches_exhaustive_parsing(spark):
    rng = random.Random(1)
    tags = [BLOCK, BLOCK, BOLD, BOLD, "</span>", "</div>", "<h1>", "<h2>", "</h2>"]
    texts = [
        "pri",
        "PRIHOD",
        "hod",
        "zaposlenih",
        "adresa Bar",
        "Rezultati",
        "123",
        "４５６",
        *"İ.., ",
    ]
    html_pages = ["".join(rng.choices(tags + texts, k=40)) for _ in range(3000)]
    captures_df = captures(
        spark, *(make_profile_capture("a", html) for html in html_pages)
    )
    all_elements = create_df(
        spark,
        "page_id long, headings array<struct<level: int, text: string>>,"
        " blocks array<struct<text: string, bold: string>>",
        [
            (n, parse_headings(html), parse_blocks(html))
            for n, html in enumerate(html_pages, 1)
        ],
    )
    expected = all_elements.withColumn("text", lit("")).withColumns(
        extraction.profile_columns()
    )
    assert collect_rows(
        extraction.extract_profiles(captures_df), *ELEMENT_COLUMNS
    ) == collect_rows(expected, *ELEMENT_COLUMNS)


def test_custom_rules_support_alternate_layout(spark):
    rules = replace(
        DEFAULT_RULES, block_class="answer", cities=("BERANE",), denied_email_words=()
    )
    captures_df = captures(
        spark,
        make_profile_capture(
            "a", "<div class=answer>Adresa Berane, Bar</div> test@a.invalid"
        ),
    )
    profiles = extraction.extract_profiles(captures_df, rules)
    assert collect_rows(profiles, "email", "grad") == [("test@a.invalid", "BERANE")]


def test_contact_candidates_are_ranked_by_format_and_deduplicated(spark):
    captures_df = captures(
        spark,
        make_profile_capture("a", FULL_PAGE + " Info@Firma.invalid"),
        make_profile_capture("b", None),
    )
    assert collect_rows(
        extraction.contact_candidates(captures_df),
        "kind",
        "preference",
        "contact",
        "denied",
    ) == [
        ("email", 1, "noreply@firma.invalid", True),
        ("email", 2, "Info@Firma.invalid", False),
        ("phone", 1, "+382 67 123 456", False),
        ("phone", 2, "020-111-222", False),
    ]


def test_blocked_flag_depends_only_on_final_url(spark):
    captures_df = captures(
        spark,
        make_profile_capture("a", "x", final_url=f"{SITE_URL}/?next=registracija"),
        make_profile_capture("a", "", final_url=f"{SITE_URL}/Registracija"),
        make_profile_capture("registracija-doo", "x"),
        make_profile_capture("a", None),
    )
    assert collect_rows(
        pages.flag_blocked(captures_df), "page_id", "blocked", "usable"
    ) == [
        (1, True, False),
        (2, False, True),
        (3, True, False),
        (4, False, False),
    ]


@pytest.mark.parametrize("max_listed", [0, 500])
def test_city_matching_is_consistent_across_list_and_join_strategies(spark, max_listed):
    texts = [
        "Adresa: Barska 1, Donji Podgorica",
        "ADRESA Niksic",
        "Bar",
        "adresa\nŽabljak",
    ]
    blocks = create_df(
        spark, "page_id long, pos int, text string", [(1, *t) for t in enumerate(texts)]
    )
    city_names = [
        "DONJI PODGORICA",
        "BAR",
        "PODGORICA",
        "BAR",
        "NIKŠIĆ",
        "GORNJI PODGORICA",
        "\nŽAB",
    ]
    cities = create_df(spark, "cities", list(enumerate(city_names, 1)))
    assert collect_rows(places.match_city(blocks, cities, max_listed=max_listed)) == [
        (1, 0, "DONJI PODGORICA", 1, 4),
        (1, 1, None, None, 0),
        (1, 3, "\nŽAB", 7, 1),
    ]


def test_drift_alerts_below_half_of_baseline_and_uses_utc_days(spark):
    named_html, empty_html = "<h1>Alfa</h1>", ""
    html_by_day = {
        0: [named_html],
        1: [named_html, empty_html],
        2: [empty_html],
        10: [empty_html],
    }
    capture_rows = (
        make_profile_capture("a", html, captured_at=at(days=day))
        for day in html_by_day
        for html in html_by_day[day]
    )
    captures_df = captures(spark, *capture_rows)
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        drift = monitoring.extraction_drift(captures_df).filter("field = 'naziv'")
        assert collect_rows(drift, "day", "baseline", "alert") == [
            (date(2025, 3, 1), None, False),
            (date(2025, 3, 2), 1.0, False),
            (date(2025, 3, 3), 2 / 3, True),
            (date(2025, 3, 11), None, False),
        ]


def test_profile_changes_follow_capture_time_and_skip_blocked_captures(spark):
    captures_df = captures(
        spark,
        make_profile_capture("a", "<h1>Beta</h1>", captured_at=at(days=2)),
        make_profile_capture(
            "a",
            "<h1>Wall</h1>",
            captured_at=at(days=1),
            final_url=f"{SITE_URL}/registracija",
        ),
        make_profile_capture("a", "<h1>Alfa</h1>"),
        make_profile_capture("a", "<h2>Beta</h2> KD 4711", captured_at=at(days=2)),
    )
    changes = monitoring.profile_changes(captures_df.union(captures_df))
    assert collect_rows(
        changes, "page_id", "previous_page_id", "field", "old_value", "new_value"
    ) == [
        (1, 3, "naziv", "Alfa", "Beta"),
        (4, 1, "kd", None, "4711"),
    ]


def test_page_store_merge_is_idempotent_and_order_independent(spark, tmp_path):
    captures_df = captures(
        spark,
        make_profile_capture("a", "old"),
        make_profile_capture("b", "only"),
        make_profile_capture("a", None, captured_at=at(days=-1)),
    )
    store = loading.open_page_store(spark, f"{tmp_path}/store")
    for batch_filter in ("page_id = 3", "page_id < 3", "page_id = 1"):
        store.merge(captures_df.filter(batch_filter))
    assert collect_rows(store.read(), "page_id", "final_url", "html") == [
        (2, f"{SITE_URL}/firma/b", "only"),
        (3, f"{SITE_URL}/firma/a", None),
    ]
