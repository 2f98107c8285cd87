from firmframe.jobs import loading
from firmframe.operators import keys
from firmframe.sources.key_files import LINE_ORDER, read_key_lines, write_key_lines
from tests.support import at, create_df, key_lines, collect_rows, settings


def test_keys_are_numbered_in_line_order_across_file_splits(spark, at_scale, tmp_path):
    expected_keys = [f"{n * 7919 % 1000:08d}" for n in range(300)]
    line_endings = ["\n", "\r\n", " \r", "\n\t\n"]
    path = tmp_path / "keys.txt"
    path.write_text(
        "".join(key + line_endings[n % 4] for n, key in enumerate(expected_keys)),
        newline="",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        cleaned_keys = keys.clean_keys(read_key_lines(spark, str(path)))
        numbered_keys = keys.number_keys(cleaned_keys, "key_file", LINE_ORDER)
        assert collect_rows(numbered_keys, "seq", "pib") == list(
            enumerate(expected_keys, 1)
        )


def test_key_file_round_trip_preserves_values(spark, tmp_path):
    lines = key_lines(spark, "\ufeff01", " 02\x85", "", '"0,3"', "a\u2028b")
    write_key_lines(lines, f"{tmp_path}/keys")
    reloaded_lines = read_key_lines(spark, f"{tmp_path}/keys")
    assert collect_rows(reloaded_lines, "value") == collect_rows(lines, "value")


def test_byte_order_mark_is_preserved_in_first_key(spark, tmp_path):
    for name, text in zip(
        "abcd", ["\ufeff01\r\n02\r\n", "\ufeff03\r04", "05\n06", "\ufeff\n07"]
    ):
        (tmp_path / name).write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "6"}):
        rows = collect_rows(
            read_key_lines(spark, str(tmp_path)), "key_file", *LINE_ORDER, "value"
        )
    assert [row[-1] for row in rows] == [
        "\ufeff01",
        "02",
        "\ufeff03",
        "04",
        "05",
        "06",
        "\ufeff",
        "07",
    ]


def test_uploads_are_split_into_keys_or_rejected_entirely(spark, tmp_path):
    # The last three are intentionally invalid UTF-8: Latin-2, UTF-16 and an encoded surrogate.
    contents = [
        "\ufeff01\r\n\r 02 \r02\x0b3\n\n02".encode(),
        b" \n",
        None,
        b"01\n\xe8",
        "01".encode("utf-16"),
        b"\xed\xa0\x80",
    ]
    uploads = create_df(
        spark, "key_uploads", [(n, "same.txt", c) for n, c in enumerate(contents)]
    )
    assert collect_rows(loading.load_key_files(uploads, str(tmp_path))) == [
        (0, 1, "\ufeff01", 4),
        (0, 2, "02", 4),
        (0, 3, "02\x0b3", 4),
        (0, 4, "02", 4),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "upload_id", "reason", "content"
    ) == [
        (2, "content_lost", None),
        *((n, "not_utf8", contents[n]) for n in (3, 4, 5)),
    ]


def test_key_list_quality(spark):
    values = [
        (2, "04000001"),
        (1, "04000001"),
        (1, "4000001.0"),
        (1, "x"),
        (1, "x "),
        (3, " "),
    ]
    lines = create_df(
        spark,
        "key_lines",
        [(n, file_id, at(), v) for n, (file_id, v) in enumerate(values)],
    )
    assert collect_rows(keys.key_list_quality(lines)) == [
        (1, 0, 4, 3, 3, 1, 1),
        (2, 0, 1, 1, 0, 0, 0),
        (3, 1, 0, 0, 0, 0, 0),
    ]
