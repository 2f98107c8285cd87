"""Tests for the company lookup and enrichment jobs, using a small synthetic company directory."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from firmframe import cli
from firmframe.jobs import enrichment, loading, publishing
from firmframe.jobs.enrichment import RunReport
from firmframe.operators import lookup, run_reports
from firmframe.operators.keys import clean_keys
from firmframe.sources import key_files
from firmframe.sources.result_csv import read_with_position, read_results_csv
from firmframe.streaming.keys import IncrementalEnrichment
from tests.support import (
    SITE_URL,
    at,
    captures,
    create_df,
    key_lines,
    make_profile_capture,
    collect_rows,
    search,
)

SIGNUP_WALL_CAPTURE = {
    "html": "<h1>Registracija</h1>",
    "final_url": f"{SITE_URL}/registracija",
}
KEYS = ("1", " 1\t", "", "2", "3", "4", "5", "6", "7", "8", "9")


@pytest.fixture(scope="module")
def directory(spark):
    captures_df = captures(
        spark,
        search("1", "other"),
        search("1", "alfa", "other"),
        make_profile_capture("alfa", "<h1>Old name</h1>"),
        make_profile_capture("alfa", "<h1>Žito</h1>PIB 1"),
        search("2", "alfa"),
        search("3"),
        search("4", "never-captured"),
        search("5", "failed"),
        make_profile_capture("failed", None),
        search("6", "walled"),
        make_profile_capture("walled", "<h1>Before the wall</h1>"),
        {**make_profile_capture("walled", None), **SIGNUP_WALL_CAPTURE},
        search("7", "../empty"),
        {"url": f"{SITE_URL}/empty", "html": ""},
        search("9", "alfa"),
        {**search("9"), **SIGNUP_WALL_CAPTURE},
    )
    return captures_df.union(captures_df)


@pytest.fixture(scope="module")
def captures_path(directory, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("captures") / "table")
    directory.write.parquet(path)
    return path


@pytest.fixture
def keys_path(tmp_path):
    (tmp_path / "keys.txt").write_text("\n".join(KEYS))
    return str(tmp_path / "keys.txt")


def test_classifies_one_outcome_per_key_line(spark, directory):
    outcomes = run_reports.classify_line_outcomes(key_lines(spark, *KEYS), directory)
    assert collect_rows(
        outcomes, "pib", "search_page_id", "profile_page_id", "status", "blocked"
    ) == [
        ("1", 2, 4, "saved", False),
        ("1", 2, 4, "saved", False),
        ("2", 5, 4, "saved", False),
        ("3", 6, None, "no_profile", False),
        ("4", 7, None, "extract_failed", False),
        ("5", 8, 9, "extract_failed", False),
        ("6", 10, 12, "saved", True),
        ("7", 13, 14, "saved", False),
        ("8", None, None, "no_profile", False),
        ("9", 16, None, "no_profile", False),
    ]


def test_fallback_skips_blocked_search_and_profile_captures(spark, directory):
    records = lookup.enrich_without_walls(
        clean_keys(key_lines(spark, *KEYS)), directory
    )
    assert collect_rows(records, "pib", "naziv", "fell_back") == [
        ("1", "Žito", False),
        ("2", "Žito", False),
        ("6", "Before the wall", True),
        ("7", None, False),
        ("9", "Žito", True),
    ]


def test_enrichment_appends_to_single_csv_file_and_returns_report(
    spark, keys_path, captures_path, tmp_path
):
    output_path = tmp_path / "results.csv"
    output_path.write_bytes(
        b"pib,naziv,email,telefon,kd,prihod,broj_zaposlenih,grad\r\n0,Kept,,,,,,\r\n"
    )
    report = enrichment.enrich_companies(
        spark, keys_path, captures_path, str(output_path)
    )
    assert report == RunReport(n_saved=5, n_keys=10)
    assert collect_rows(read_results_csv(spark, str(output_path)), "pib", "naziv") == [
        ("0", "Kept"),
        ("1", "Žito"),
        ("1", "Žito"),
        ("2", "Žito"),
        ("6", "Registracija"),
        ("7", None),
    ]


def test_enrichment_preserves_key_order_and_writes_skipped_keys(
    spark, captures_path, tmp_path
):
    (tmp_path / "keys.txt").write_text("\ufeff1\n7\n4\n2\n3\n6\n1\n", encoding="utf-8")
    report = enrichment.enrich_companies(
        spark, f"{tmp_path}/keys.txt", captures_path, f"{tmp_path}/results"
    )
    assert collect_rows(
        read_with_position(spark, f"{tmp_path}/results"), "position", "pib"
    ) == list(enumerate("7261", 1))
    assert collect_rows(
        spark.read.parquet(report.skipped_path), "pib", "status", "profile_url"
    ) == [
        ("3", "no_profile", None),
        ("4", "extract_failed", f"{SITE_URL}/firma/never-captured"),
        ("\ufeff1", "no_profile", None),
    ]


def test_unreadable_key_file_fails_without_writing_output(
    spark, captures_path, tmp_path
):
    key_file = tmp_path / "keys.txt"
    output_path = tmp_path / "results"
    with pytest.raises(AnalysisException):
        enrichment.enrich_companies(
            spark, str(key_file), captures_path, str(output_path)
        )
    key_file.write_bytes(b"1\n\xff\n")
    with pytest.raises(Exception, match="INVALID_UTF8"):
        enrichment.enrich_companies(
            spark, str(key_file), captures_path, str(output_path)
        )
    assert not output_path.exists()


def test_restart_skips_completed_stages(spark, keys_path, captures_path, tmp_path):
    job_args = (spark, keys_path, captures_path, f"{tmp_path}/results", "march")
    enrichment.enrich_companies(*job_args)
    run_report, audit = enrichment.enrich_and_clean(*job_args)
    assert run_report is None
    assert (audit.n_rows, audit.pib_issues, audit.diacritic_issues) == (5, 5, 3)
    assert enrichment.enrich_and_clean(*job_args) == (None, None)
    stored_rows = collect_rows(
        read_results_csv(spark, f"{tmp_path}/results"), "pib", "naziv"
    )
    assert len(stored_rows) == 5
    assert stored_rows[0] == ("00000001", "Zito")


def test_resume_appends_each_pending_key_once(spark, directory, tmp_path):
    output_path = f"{tmp_path}/results"
    first_run = enrichment.resume_enrichment(
        key_lines(spark, "1", "1", "3"), directory, output_path
    )
    assert (first_run.n_done, first_run.n_saved, first_run.n_open) == (0, 1, 1)
    second_run = enrichment.resume_enrichment(
        key_lines(spark, "1", "00000001", "3"), directory, output_path
    )
    assert (second_run.n_done, second_run.n_saved, second_run.n_open) == (2, 0, 1)
    assert collect_rows(second_run.attempts, "pib", "status", "naziv") == [
        ("3", "no_profile", None)
    ]
    assert collect_rows(read_results_csv(spark, output_path), "pib", "naziv") == [
        ("1", "Žito")
    ]


def test_uploads_are_enriched_independently(spark, directory, tmp_path):
    contents = [b"3\n\n2\n1", b"1\n\xff", b"1"]
    uploads = create_df(
        spark, "key_uploads", [(n, "keys.txt", c) for n, c in enumerate(contents)]
    )
    summary = enrichment.enrich_key_files(uploads, directory, str(tmp_path))
    assert collect_rows(summary, "upload_id", "n_saved", "n_keys") == [
        (0, 2, 3),
        (1, 0, 0),
        (2, 1, 1),
    ]
    assert collect_rows(
        read_results_csv(spark, f"{tmp_path}/results"), "upload_id", "seq", "pib"
    ) == [
        ("0", "2", "2"),
        ("0", "3", "1"),
        ("2", "1", "1"),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejected"), "upload_id") == [
        (1,)
    ]


def test_skipped_keys_are_written_as_retry_uploads(spark, directory, tmp_path):
    uploads = create_df(
        spark,
        "key_uploads",
        [(1, "a.txt", "4\n1\n\ufeff1\r\n4".encode()), (2, "b.txt", b"1")],
    )
    summary = enrichment.enrich_key_files(uploads, directory, str(tmp_path))
    assert collect_rows(summary, "upload_id", "n_saved", "n_skipped", "n_keys") == [
        (1, 1, 3, 4),
        (2, 1, 0, 1),
    ]
    retry_keys = loading.load_key_files(
        spark.read.parquet(f"{tmp_path}/retry"), f"{tmp_path}/again"
    )
    assert collect_rows(retry_keys, "upload_id", "seq", "pib") == [
        (1, 1, "4"),
        (1, 2, "\ufeff1"),
        (1, 3, "4"),
    ]


def test_register_is_keyed_by_tax_id_extracted_from_page(spark, tmp_path):
    captures_df = captures(
        spark,
        make_profile_capture(
            "new",
            "<h1>Newest</h1>PIB 020000019, xPIB:\xa0:02000001",
            captured_at=at(days=1),
        ),
        make_profile_capture("old", "<h1>Older</h1>PIB02000001"),
        make_profile_capture("b", "<h1>Beta</h1>PIB: 02000002"),
        make_profile_capture("none", "pib 02000003"),
        make_profile_capture(
            "wall", "PIB 02000004", final_url=SIGNUP_WALL_CAPTURE["final_url"]
        ),
        search("5", html="PIB 02000005"),
    )
    keys = clean_keys(key_lines(spark, " 02000001", "02000001", "2000002"))
    register = publishing.publish_profile_register(
        captures_df.union(captures_df), keys, str(tmp_path)
    )
    assert collect_rows(register, "pib", "naziv", "requested") == [
        ("02000001", "Newest", True),
        ("02000002", "Beta", False),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/without_pib"), "page_id") == [
        (4,)
    ]


def test_restart_reparses_pages_only_when_captures_change(
    spark, directory, tmp_path, monkeypatch
):
    original_lookup, calls = lookup.look_up_fields, []
    monkeypatch.setattr(
        lookup,
        "look_up_fields",
        lambda *args: calls.append(1) or original_lookup(*args),
    )
    updated_captures = directory.union(
        captures(spark, make_profile_capture("alfa", "<h1>Renamed</h1>", page_id=99))
    )
    (tmp_path / "inbox").mkdir()
    for run_index, (captures_df, expected_calls) in enumerate(
        [(directory, 1), (directory, 1), (updated_captures, 2)]
    ):
        (tmp_path / "inbox" / f"{run_index}.txt").write_text(
            "1\n" if run_index else "\ufeff2\n1", encoding="utf-8"
        )
        job = IncrementalEnrichment(
            captures_df, f"{tmp_path}/job", key_files.ORIGIN_SCHEMA
        )
        results = job.catch_up(key_files.stream_key_lines(spark, f"{tmp_path}/inbox"))
        assert len(calls) == expected_calls
    assert collect_rows(results, "pib", "naziv") == [
        ("1", "Renamed"),
        ("1", "Žito"),
        ("1", "Žito"),
    ]


def test_new_key_files_are_enriched_incrementally(spark, directory, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = IncrementalEnrichment(directory, f"{tmp_path}/job", key_files.ORIGIN_SCHEMA)
    for name, text in (("first.txt", "1\n3\n"), ("second.txt", "2\r\n1")):
        (input_dir / name).write_text(text)
        results = job.catch_up(key_files.stream_key_lines(spark, str(input_dir)))
    actual = [
        (Path(file).name, pib) for file, pib in collect_rows(results, "key_file", "pib")
    ]
    assert actual == [("first.txt", "1"), ("second.txt", "1"), ("second.txt", "2")]


def test_cli_enriches_and_cleans(spark, keys_path, captures_path, tmp_path, caplog):
    output_path = f"{tmp_path}/results"
    path_args = [
        "--input",
        keys_path,
        "--captures",
        captures_path,
        "--output",
        output_path,
    ]
    with caplog.at_level("INFO", "firmframe"):
        cli.main(["enrich", *path_args, "--resume", "--clean"])
    assert "saved: 4" in caplog.text
    assert collect_rows(read_results_csv(spark, output_path), "pib") == [
        (f"0000000{n}",) for n in (1, 2, 6, 7)
    ]
