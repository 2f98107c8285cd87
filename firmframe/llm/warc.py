"""Read and write WARC 1.1 archives, storing duplicate payloads as revisit records.

A capture has ``page_id``, ``url``, ``captured_at`` and ``payload``. Deduplication compares only
SHA-256 digests, and no join or aggregation collects all copies of a payload in one partition.
"""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    isnull,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    timestamp_add,
    unix_micros,
    when,
)

from firmframe.llm.arrays import BATCH_BYTES
from firmframe.llm.memory import limit_arrow_batches
from firmframe.operators.frames import with_columns_once
from firmframe.operators.joins import prefilter, salted_join, sparse_left_join
from firmframe.sources.folders import Location
from firmframe.sources.workspace import (
    materialize,
    materialize_measured,
    scratch_tables,
)

# Revisit profile that the WARC 1.1 standard defines for identical payloads.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"

# Lowercase names of the headers to parse, mapped to their output columns.
_HEADER_TO_COLUMN = {
    b"page-id": "page_id",
    b"warc-target-uri": "url",
    b"warc-date": "captured_at",
    b"warc-type": "record_type",
    b"warc-record-id": "record_id",
    b"warc-refers-to": "refers_to_record",
    b"warc-payload-digest": "stated_digest",
}
_PARSED_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _HEADER_TO_COLUMN.values()),
        ("payload", pa.binary()),
    ]
)


def pages_to_captures(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Convert pages to captures with UTF-8 encoded ``html`` as the payload. Extra columns are dropped."""
    captured_at = lit(None).cast("timestamp") if captured_at is None else captured_at
    payload = col("html").cast("binary")
    return pages.select(
        "page_id", "url", captured_at.alias("captured_at"), payload.alias("payload")
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record per capture to a new folder of ``.warc.gz`` files, generating new headers.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the lowest
    ``page_id`` becomes the response and the rest become revisits. Null IDs sort last, and ties are
    broken by URL and timestamp.

    A null payload or URL is written as empty and a null timestamp as 1970-01-01. Duplicate rows produce
    identical records. Line breaks in URLs are percent-encoded. Each archive holds ``archive_bytes`` of
    payloads on average. The folder is created atomically and has no records if the input is empty.
    """
    spark, captures = captures.sparkSession, _with_header_fields(captures)
    limit_arrow_batches(spark)

    def write_files(folder: str) -> None:
        headers, mean_bytes = materialize_measured(
            captures.drop("payload"), avg("payload_bytes")
        )
        revisits = _find_revisits(
            headers.filter(headers.payload_bytes >= min_revisit_bytes)
        )
        records = sparse_left_join(captures, revisits, "record_id").select(
            _serialize_record().alias("value")
        )
        records_per_file = 1 + int(
            archive_bytes / max(mean_bytes or 0, min_revisit_bytes, 1)
        )
        gzip_members = records.mapInArrow(_compress_records, records.schema).select(
            col("value").cast("string")
        )
        gzip_members.write.options(
            lineSep="\0", maxRecordsPerFile=records_per_file
        ).text(folder)
        output_dir = Location(spark, folder)
        for name in output_dir.names():
            (output_dir / name).rename_to(
                output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )

    with scratch_tables():
        if not Location(spark, path).create(write_files):
            raise FileExistsError(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a folder of plain or gzipped archives. A corrupt archive fails the job.

    Returns ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``, ``refers_to_record``,
    ``stated_digest`` and the ``payload`` as stored, which is empty for a revisit.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = ", ".join(
        [*(f"{name} string" for name in _HEADER_TO_COLUMN.values()), "payload binary"]
    )
    casts = {
        "page_id": col("page_id").cast("long"),
        "captured_at": col("captured_at").cast("timestamp"),
    }
    return files.mapInArrow(_parse_files, schema).withColumns(casts)


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return responses and revisits with the size and SHA-256 computed from the full payload as read.

    Adds ``payload_bytes``, ``payload_digest`` and ``refers_to``, the original's ``page_id``; all three
    are null for a revisit whose original is missing. By default only headers are shuffled. Set
    ``with_payloads`` to include the full ``payload``, so the result can be used as captures.
    """
    payload_columns = [
        "payload_bytes",
        "payload_digest",
        *(["payload"] if with_payloads else []),
    ]
    with_metadata = records.withColumns(_payload_metadata_columns())
    materialized = materialize(
        with_metadata if with_payloads else with_metadata.drop("payload")
    )
    responses, revisits = (
        materialized.filter(materialized.record_type == kind)
        for kind in ("response", "revisit")
    )
    first_response = F.min(
        struct(isnull("page_id").alias("anonymous"), "page_id", *payload_columns)
    )
    candidates = prefilter(responses, revisits, "stated_digest")
    originals = materialize(
        candidates.groupBy("stated_digest").agg(first_response.alias("original"))
    )
    inherited = {name: col("original")[name] for name in payload_columns} | {
        "refers_to": col("original.page_id")
    }
    joined = salted_join(revisits, originals, "stated_digest", ["record_id"], "left")
    resolved = joined.withColumns(inherited).drop("original")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _payload_metadata_columns() -> dict[str, Column]:
    return {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }


def _with_header_fields(captures: DataFrame) -> DataFrame:
    """Add WARC header values. The record ID is derived from them, so it is stable across retries."""
    url = coalesce("url", lit(""))
    for line_break, encoded in (("\r", "%0D"), ("\n", "%0A")):
        url = replace(url, lit(line_break), lit(encoded))
    micros = coalesce(unix_micros("captured_at"), lit(0))
    utc_timestamp = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    date = date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    normalized = captures.select("page_id", url, date, coalesce("payload", lit(b"")))
    record_hash = md5(concat_ws("\n", "url", "date", "payload_digest", "page_id"))
    # Format as a name-based UUID, replacing two hex digits with the version (3) and variant (8).
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    with_metadata = normalized.toDF("page_id", "url", "date", "payload").withColumns(
        _payload_metadata_columns()
    )
    return with_columns_once(with_metadata, record_id=record_id)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each revisit and the ``original`` it refers to."""
    first_capture = F.min(
        struct(
            isnull("page_id").alias("anonymous"), "page_id", "url", "date", "record_id"
        )
    )
    per_digest = headers.groupBy("payload_digest").agg(
        first_capture.alias("original"), count("*").alias("copies")
    )
    originals = materialize(per_digest.filter(col("copies") > 1))
    duplicates = salted_join(headers, originals, "payload_digest", ["record_id"])
    revisits = duplicates.filter(duplicates.record_id != duplicates.original.record_id)
    return materialize(revisits.select("record_id", "original").distinct())


def _serialize_record() -> Column:
    original = col("original")
    http_header = concat(lit(_HTTP_HEADER_PREFIX), "payload_bytes", lit(_BLANK_LINE))
    body = when(original.isNull(), col("payload")).otherwise(lit(b""))
    headers = {
        "WARC-Type": when(original.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "payload_digest"),
        "WARC-Profile": when(original.isNotNull(), _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": original.date,
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_text = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines), lit(_BLANK_LINE), http_header
    )
    return concat(header_text.cast("binary"), body, lit(_BLANK_LINE.encode()))


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as its own gzip member, so readers can seek, and strip the last byte.

    That byte is the most significant byte of the uncompressed size. It is normally zero, so the text
    writer's NUL line separator restores it. For records of 16 MB or more it may be nonzero, in which
    case an empty member is appended first.
    """
    for batch in batches:
        gzip_members = (
            gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            for record in batch["value"]
        )
        nul_terminated = (
            data + gzip.compress(b"", mtime=0) if data[-1] else data
            for data in gzip_members
        )
        yield pa.record_batch(
            {"value": pa.array([data[:-1] for data in nul_terminated], pa.binary())}
        )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        if content.startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), BATCH_BYTES)
        for record in _parse_records(stream):
            buffer.append(record)
            buffered_bytes += sum(map(len, record.values()))
            if buffered_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _PARSED_RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PARSED_RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, str | bytes]]:
    """Parse records by ``Content-Length``, so a payload can safely contain WARC-like content."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version_line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            headers[name.lower()] = value.strip()
        length = int(headers.get(b"content-length", -1))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(
                f"WARC record {headers.get(b'warc-record-id')!r} is cut short"
            )
        if headers.get(b"content-type", b"").startswith(b"application/http"):
            block = block.partition(_BLANK_LINE.encode())[2]
        known = headers.keys() & _HEADER_TO_COLUMN
        yield {"payload": block} | {
            _HEADER_TO_COLUMN[name]: headers[name].decode(errors="replace")
            for name in known
        }
