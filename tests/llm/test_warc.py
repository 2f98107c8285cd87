import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from firmframe.llm import queries, queries_sql
from firmframe.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import assert_matches_sql, at, create_df, collect_rows, settings

CAPTURE_SCHEMA = "page_id bigint, url string, captured_at timestamp, payload binary"

# A synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, at_scale, tmp_path):
    long_text = prose(1, 2000) * 1500
    pages = [
        (9, "u9", "é" * 50, 3),
        (3, None, "é" * 50, None),
        (None, "anonymous", "é" * 50, 3),
        (4, "u4", "x" * 99, None),
        (5, "u5", "x" * 99, None),
        (6, "u6\r\nWARC-Type: revisit", None, None),
        (7, "u7", "", None),
        (10, "u10", WARC_LIKE_PAYLOAD, None),
        *[(11, "u11", WARC_LIKE_PAYLOAD, 10)] * 2,
        (12, "u12", long_text, None),
        (13, "u13", long_text, 12),
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        pages_to_captures(with_conflicting_columns(create_df(spark, "pages", pages))),
        archive_dir,
    )
    records_df = resolve_revisits(read_archives(spark, archive_dir), with_payloads=True)
    actual = collect_rows(
        records_df,
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    expected = []
    for page_id, _, html, original_id in sorted(pages, key=lambda page: page[0] or 0):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                payload,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert actual == expected


def test_archives_deduplicate_payloads_and_can_be_rewritten(spark, tmp_path):
    payload = bytes(range(256))
    captures = [
        (n, f"https://site.invalid/{n}", at(hours=n), payload) for n in range(30)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        write_archives(
            create_df(spark, CAPTURE_SCHEMA, captures), str(tmp_path / "old")
        )
        resolved_df = resolve_revisits(
            read_archives(spark, str(tmp_path / "old")), with_payloads=True
        )
        write_archives(
            resolved_df.filter("page_id >= 10"),
            str(tmp_path / "new"),
            archive_bytes=1000,
        )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "new").glob("*.warc.gz")
    ]
    assert len(archives) > 3
    assert all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )
    assert b"".join(archives).count(payload) == 1
    assert (
        b"".join(archives).count(
            b"\r\nWARC-Refers-To-Date: 2025-03-01T10:00:00.000000Z\r\n"
        )
        == 19
    )
    rewritten_df = resolve_revisits(read_archives(spark, str(tmp_path / "new")), True)
    assert (
        collect_rows(rewritten_df, "page_id", "url", "captured_at", "payload")
        == captures[10:]
    )


def test_writes_one_gzip_member_per_record_and_refuses_to_overwrite(spark, tmp_path):
    captures_df = create_df(
        spark, CAPTURE_SCHEMA, [(n, "u", None, bytes([n])) for n in range(20)]
    )
    write_archives(captures_df, str(tmp_path / "archives"))
    members = []
    for remaining in (
        path.read_bytes() for path in tmp_path.glob("archives/*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [member.count(b"WARC/1.1\r\n") for member in members] == [1] * 20
    with pytest.raises(FileExistsError):
        write_archives(captures_df, str(tmp_path / "archives"))


def test_orphaned_revisit_has_no_payload(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:X\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_rows(records_df, "record_type", "payload_bytes", "refers_to") == [
        ("revisit", None, None)
    ]


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncated: the payload is shorter than its Content-Length.
    (tmp_path / "a.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_archive_pages_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archive_pages(spark, data_dir), data_dir, queries_sql.ARCHIVE_PAGES
    )
