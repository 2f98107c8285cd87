"""Tests for reading and writing the result CSV, and for the cleaning job that overwrites it."""

import csv
import io
import random
from itertools import product

import pytest
from pyspark.sql.functions import assert_true, col, lit

from firmframe.jobs.cleaning import clean_results
from firmframe.operators.ordered import sort_globally
from firmframe.sources.folders import Location
from firmframe.sources.result_csv import (
    append_results_csv,
    overwrite_results_csv,
    read_with_position,
    read_results_csv,
)
from tests.support import create_df, collect_rows, settings

# Synthetic records with intentionally corrupted values.
DIRTY_CSV = 'kd,pib,web,naziv,telefon,a.b\r\n1.0.0,7.0,č.invalid,"Đ\r\n""x""",67.0,š.0\r\n\r\n,8\r\n'
CLEANED_ROWS = [
    (None, "00000008", None, None, None, None),
    ("1.0", "00000007", "c.invalid", 'Dj\r\n"x"', "067", "š.0"),
]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "results.csv")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_arbitrary_text_round_trips_as_standard_csv(spark, path, tmp_path):
    alphabet = ["\r", "\n", '"', "\\", ",", " ", "a", "\0", "#", "\ufeff"]
    values = [
        "".join(chars) for n in (1, 2, 3) for chars in product(alphabet, repeat=n)
    ]
    values += ["NA", "null", "007", "+1.0", "pib", "ž" * 20_000]
    expected = sorted((value, value) for value in values * 2)
    records_df = create_df(
        spark, "pib string, naziv string", [(value, value) for value in values]
    )
    append_results_csv(records_df, path)
    append_results_csv(records_df, path)
    assert collect_rows(read_results_csv(spark, path)) == expected

    stdlib_rows = []
    for part_file in tmp_path.glob("*/*/*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            stdlib_rows += [(row["pib"], row["naziv"]) for row in csv.DictReader(file)]
    assert sorted(stdlib_rows) == expected


def test_append_aligns_columns_with_existing_header(spark, path):
    append_results_csv(
        create_df(spark, "a string, b string, c string", [("", None, "3")]), path
    )
    append_results_csv(
        create_df(spark, "b string, a string", [("2", "1"), (None, None)]), path
    )
    assert collect_rows(read_results_csv(spark, path)) == [
        (None, None, None),
        (None, None, "3"),
        ("1", "2", None),
    ]
    with pytest.raises(ValueError, match="no column for: d"):
        append_results_csv(create_df(spark, "d string", [("4",)]), path)


def test_named_run_append_is_idempotent_after_overwrite(spark, path):
    records_df = create_df(spark, "pib string, naziv string", [("1", "a")])
    assert append_results_csv(records_df, path, "first")
    overwrite_results_csv(
        read_results_csv(spark, path).withColumn("naziv", lit("b")), path
    )
    assert not append_results_csv(records_df, path, "first")
    assert collect_rows(read_results_csv(spark, path)) == [("1", "b")]


def test_failed_append_commits_no_rows(spark, path):
    ids_df = spark.range(4, numPartitions=4)
    append_results_csv(ids_df, path)
    failing_df = ids_df.filter(assert_true(col("id") < 3, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        append_results_csv(failing_df, path)
    assert read_results_csv(spark, path).count() == 4


def test_appends_crlf_records_to_lf_file(spark, path):
    write(path, 'pib,a.b,web\n1,a,b\n2,"c\r\nd",e\r\n3,\r\n')
    append_results_csv(create_df(spark, "`a.b` string", [("f",)]), path)
    assert collect_rows(read_results_csv(spark, path)) == [
        (None, "f", None),
        ("1", "a", "b"),
        ("2", "c\r\nd", "e"),
        ("3", None, None),
    ]


def test_date_prefixed_file_name_is_not_treated_as_a_run(spark, tmp_path):
    path = f"{tmp_path}/20250301-results.csv"
    write(path, "pib\r\n1\r\n")
    assert append_results_csv(
        create_df(spark, "pib string", [("2",)]), path, "results.csv"
    )
    assert collect_rows(read_results_csv(spark, path)) == [("1",), ("2",)]


def test_preserves_columns_with_duplicate_or_empty_header_names(spark, path):
    write(path, "pib,PIB,,\n1,2,3,4\n")
    assert collect_rows(read_results_csv(spark, path)) == [("1", "2", "3", "4")]


def test_cleaning_audits_previews_overwrites_and_backs_up_original(
    spark, path, tmp_path
):
    write(path, "\ufeff" + DIRTY_CSV)
    report = clean_results(spark, path)
    assert (report.n_rows, report.pib_issues, report.phone_issues) == (2, 2, 1)
    assert (report.kd_issues, report.diacritic_issues) == (1, 1)
    assert [row.pib for row in report.preview] == ["00000007", "00000008"]
    assert read_results_csv(spark, path).columns == DIRTY_CSV.split()[0].split(",")
    assert collect_rows(read_results_csv(spark, path)) == CLEANED_ROWS
    (backup_file,) = tmp_path.glob("results.csv.versions/until-*")
    assert backup_file.read_bytes().decode("utf-8-sig") == DIRTY_CSV


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"pib,naziv,kd\n1,a,2\n", "lack these columns: telefon"),
        (
            b"pib,naziv,telefon,kd\n" + b"1,a,2,3\n" * 9 + b"1,a,2,3,4\n",
            "more cells than the header",
        ),
        (b'pib,naziv,telefon,kd\n1,"a\n2,b,3,4\n', "open quote"),
        (b'pib,naziv,telefon,kd\n1,a,2,"3\n2,b,3,4\n3,c,4,5\n', "open quote"),
        ("pib,naziv,telefon,kd\n1,Čelik,2,3\n".encode("cp1250"), "not UTF-8"),
    ],
)
def test_cleaning_rejects_malformed_csv_without_data_loss(
    spark, path, tmp_path, content, complaint
):
    (tmp_path / "results.csv").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        clean_results(spark, path)
    if "lack" not in complaint:
        with pytest.raises(ValueError, match=complaint):
            append_results_csv(create_df(spark, "pib string", [("9",)]), path)
    assert (tmp_path / "results.csv").read_bytes() == content


@pytest.mark.parametrize("renames_before_stop", [0, 1, 2])
def test_interrupted_cleaning_recovers_and_cleans_each_row_exactly_once(
    spark, path, monkeypatch, renames_before_stop
):
    write(path, DIRTY_CSV)
    original_rename = Location.rename_to
    completed_renames = []

    def rename_or_fail(source, target):
        if len(completed_renames) == renames_before_stop:
            raise InterruptedError
        completed_renames.append(original_rename(source, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename_to", rename_or_fail)
        clean_results(spark, path)
    assert read_results_csv(spark, path).count() == 2
    clean_results(spark, path)
    assert clean_results(spark, path) is None
    assert collect_rows(read_results_csv(spark, path)) == CLEANED_ROWS


@pytest.mark.parametrize(
    ("text", "names"),
    [
        pytest.param('\n1,"A\r"\n', ["A\r"], id="quoted return"),
        pytest.param("\r\n2,B\n3,C,,\r4,D", ["B", "C", "D"], id="mixed endings"),
        pytest.param("\n\r\n1,A\n\n", ["A"], id="blank lines"),
        pytest.param("," + "long " * 3600 + "\n1,A\n", ["A"], id="long header"),
    ],
)
def test_cleaning_and_appending_preserve_externally_written_records(
    spark, tmp_path, text, names
):
    cleaned_path = str(tmp_path / "cleaned.csv")
    appended_path = str(tmp_path / "extended.csv")
    for path in (cleaned_path, appended_path):
        write(path, "pib,naziv,telefon,kd" + text)
    assert clean_results(spark, cleaned_path).n_rows == len(names)
    append_results_csv(create_df(spark, "naziv string", [("new",)]), appended_path)
    assert collect_rows(
        read_with_position(spark, cleaned_path), "position", "naziv"
    ) == list(enumerate(names, 1))
    assert collect_rows(
        read_with_position(spark, appended_path), "position", "naziv"
    ) == list(enumerate([*names, "new"], 1))


def test_parallel_read_handles_quoted_cells_across_split_boundaries(
    spark, at_scale, path
):
    rng = random.Random(1)
    # Synthetic cells with stray quotes and quoted multiline values that look like records.
    cells = ["a", "", 'b"', "\ufeffc", '"\n"', '"x,""\r\n,"', '"\n\n1,2\n,"', '"\r"d"']
    cells.append('"' + "e,f\n" * 99 + '"')
    records = (
        ",".join(rng.choices(cells, k=2)) + rng.choice(["\n", "\r\n", "\r"])
        for _ in range(200)
    )
    text = "pib,naziv\n" + "".join(records)
    write(path, text)
    reader = csv.reader(io.StringIO(text, newline=""))
    expected = [(n, pib or None, name or None) for n, (pib, name) in enumerate(reader)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            collect_rows(read_with_position(spark, path), "position", "pib", "naziv")
            == expected[1:]
        )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "pib,kd\n1,2\n")
    write(tmp_path / "b.csv", "kd,pib\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_results_csv(spark, str(tmp_path))


def test_cleaning_preserves_row_order_across_runs_of_unequal_size(
    spark, path, tmp_path
):
    def append_range(start, stop):
        ids_df = sort_globally(spark.range(start, stop), "id")
        append_results_csv(
            ids_df.select(*["id"] * 4).toDF("naziv", "pib", "telefon", "kd"), path
        )

    for start, stop in ((0, 3), (3, 200), (200, 3000)):
        append_range(start, stop)
    report = clean_results(spark, path)
    append_range(3000, 3010)
    files = sorted(tmp_path.glob("results.csv/*/*.csv"))
    stored_records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert [int(record["naziv"]) for record in stored_records] == list(range(3010))
    assert [row.asDict() for row in report.preview] == stored_records[:5]
    assert sum("cleaned" in file.parent.name for file in files) > 1
