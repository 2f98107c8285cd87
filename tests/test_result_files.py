"""Tests for result files stored in a table, using synthetic and often intentionally malformed data."""

import csv
import io
import random

from firmframe.jobs import cleaning, loading
from firmframe.operators import result_files
from firmframe.plans import results, results_sql
from tests.support import create_df, collect_rows, run_sql

HEADER = "pib,naziv,telefon,kd"


def make_result_files(spark, *contents):
    return create_df(
        spark, "result_files", [(n, "f.csv", text) for n, text in enumerate(contents)]
    )


def test_status_reports_first_validation_error(spark):
    expected = {
        None: ("empty", None),
        "\ufeff\r\n\n": ("empty", None),
        'pib\n1,"a""': ("open_quote", None),
        "pib,naziv,telefon,KD\n1,2,3,4,5": ("missing_columns", None),
        f"{HEADER}\n1,2,3,4,": ("extra_cells", None),
        f"\ufeff\n{HEADER}": ("ok", 0),
        f'x,"pib",{HEADER}\r \r\r""\n1,a"b,"c\n"d"': ("ok", 3),
    }
    validated_df = result_files.validate_result_files(
        result_files.parse_result_files(make_result_files(spark, *expected))
    )
    assert [row[1:] for row in collect_rows(validated_df)] == list(expected.values())


def test_parsing_matches_stdlib_csv(spark):
    rng = random.Random(1)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "\r", "a", " ", "\\", "\u2028"]
    texts = ["h\n" + "".join(rng.choices(tokens, k=n % 20)) for n in range(1500)]
    texts.append('h\n"' + 'a""\n' * 20_000 + '"')
    parsed_df = result_files.parse_result_files(make_result_files(spark, *texts))
    for text, (_, status, records) in zip(
        texts, collect_rows(parsed_df, "export_id", "status", "records")
    ):
        *expected, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\nEND", newline=""))
        )
        assert (status == "open_quote") == (last_record != ["END"])
        assert status == "open_quote" or records == expected[1:]


def test_loading_maps_columns_by_name_and_preserves_unknown_columns(spark, tmp_path):
    files_df = make_result_files(
        spark, 'kd,note,pib,naziv,telefon,pib\n01,n, 2 ,"",NA,again\n3', "pib;kd"
    )
    loaded_df = loading.load_result_files(files_df, str(tmp_path))
    assert collect_rows(
        loaded_df, "record_no", "pib", "naziv", "telefon", "kd", "web"
    ) == [
        (1, " 2 ", None, "NA", "01", None),
        (2, None, None, None, "3", None),
    ]
    assert collect_rows(
        loaded_df.filter("record_no = 1"), "other_cells.column", "other_cells.value"
    ) == [(["note", "pib"], ["n", "again"])]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_rows(rejected_df, "export_id", "reason", "content") == [
        (1, "missing_columns", "pib;kd")
    ]


def test_cleaning_preserves_column_layout_of_each_file(spark, tmp_path):
    dirty_csv = 'kd,"a,b",pib,naziv,telefon\r\n1.0.0,š.0,7.0,"Đ\r\n""x""",67\r\n.0\r\n'
    cleaned_df = cleaning.clean_result_files(
        make_result_files(spark, dirty_csv, HEADER, ""), str(tmp_path)
    )
    expected_csv = (
        'kd,"a,b",pib,naziv,telefon\n1.0,š.0,00000007,"Dj\r\n""x""",067\n""\n'
    )
    assert collect_rows(cleaned_df.drop("file_name")) == [
        (0, expected_csv, 2, 1, 1, 2, 1),
        (1, f"{HEADER}\n", 0, 0, 0, 0, 0),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "export_id", "reason"
    ) == [(2, "empty")]


def test_salvage_handles_each_corruption_type(spark, tmp_path):
    files_df = make_result_files(
        spark,
        'PIB; naziv;telefon;kd\n01;"a;b", c;2;3\n02;"d\ne";;',
        "pib\tnaziv\n03\ta|b",
        f'{HEADER}\n04,"cut, sho\n05,"whole",6,7\n06,"cut ""again',
        f"{HEADER}\n07,Alfa,04000001,Beta,1,2\n08,Gam04000002,Delta,3,4\n09,a,b,c,d\n10,a,b,c,,",
        "nothing,known\n1,2",
        f"{HEADER}\nfine,so,not,salvaged",
    )
    salvaged_df = loading.salvage_result_files(files_df, f"{tmp_path}/salvaged")
    assert collect_rows(
        salvaged_df, "export_id", "record_no", "pib", "naziv", "kd", "repair", "surplus"
    ) == [
        (0, 1, "01", "a;b, c", "3", "intact", None),
        (0, 2, "02", "d\ne", None, "intact", None),
        (1, 1, "03", "a|b", None, "intact", None),
        (2, 1, "04", "cut, sho", None, "cut_short", None),
        (2, 2, "05", "whole", "7", "intact", None),
        (2, 3, "06", 'cut "again', None, "cut_short", None),
        (3, 1, "07", "Alfa", None, "cut_short", None),
        (3, 2, "04000001", "Beta", "2", "unglued", None),
        (3, 3, "08", "Gam", None, "cut_short", None),
        (3, 4, "04000002", "Delta", "4", "unglued", None),
        (3, 5, "09", "a", "c", "overlong", "d"),
        (3, 6, "10", "a", "c", "intact", None),
    ]


def test_salvage_recovers_records_only_from_rejected_files(spark, data_dir):
    statuses = run_sql(data_dir, results_sql.VALIDATE_RESULT_FILES).to_pylist()
    rejected_ids = {
        row["export_id"] for row in statuses if row["status"] not in ("ok", "empty")
    }
    salvaged_df = results.salvage_result_files(spark, data_dir)
    assert {
        export_id for (export_id,) in collect_rows(salvaged_df, "export_id")
    } == rejected_ids
    assert (
        salvaged_df.filter("pib RLIKE '^[0-9]{7,8}'").count()
        > 0.85 * salvaged_df.count()
    )
