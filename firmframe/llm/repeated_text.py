"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a fixed-length substring. Sharding by document would require merging every shard with
every other shard, so the corpus is sharded by content instead:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings, so identical windows
   have the same anchor. Consecutive windows with the same anchor form a *passage*. A passage with a unique
   anchor cannot contain a repeat, and identical passages are deduplicated and counted.
2. Passages are partitioned into shards by anchor. Each shard's suffix array and longest common prefix
   (LCP) array identify its repeated windows.
3. A skewed anchor is split across several shards. Their distinct windows, still in suffix order, are
   partitioned into buckets and merged using binary search.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from firmframe.functions.text import is_true
from firmframe.llm.columns import document_key, unpack_with_text
from firmframe.llm.passages import (
    EXTRACTED_PASSAGE_SCHEMA,
    OCCURRENCE_SCHEMA,
    PASSAGE_KEY_COLUMNS,
    cut_passages,
    extract_passages,
)
from firmframe.llm.shard_search import MATCH_SCHEMA, merge_buckets, search_shards
from firmframe.llm.shared_keys import find_records_with_duplicate_keys
from firmframe.operators.joins import prefilter, salted_join, sparse_left_join
from firmframe.operators.sizing import get_shuffle_partitions
from firmframe.sources.workspace import (
    materialize,
    materialize_measured,
    scratch_tables,
)

# Target size, in bytes, of the windows merged in one bucket.
_BUCKET_BYTES = 16 << 20


def find_repeated_spans(
    docs: DataFrame, window: int = 400, shard_bytes: int = 256 << 10
) -> DataFrame:
    """Return each row as a ``document`` struct, with the ``spans`` covered by repeated windows.

    A window of ``window`` UTF-8 bytes is repeated if it also occurs elsewhere in the same text or in
    another one. Spans are maximal, sorted, and have ``start`` and ``stop`` offsets. Null, empty and short
    texts have no spans. Duplicate rows count as repeats, ``doc_id`` may be null, and empty input returns
    no rows. Whole passages are compared by their 128-bit digests.
    """
    if window < 2:
        raise ValueError("A window needs at least two bytes")
    keyed_docs = docs.select(
        document_key("text").alias("key"), struct("*").alias("document")
    )
    texts = keyed_docs.select("key", col("document.text").cast("binary").alias("text"))
    texts = texts.filter(length("text") >= window)

    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    split_fn = partial(cut_passages, window=window)
    candidates = find_records_with_duplicate_keys(
        texts, split_fn, OCCURRENCE_SCHEMA, 4 * n_bytes // window
    )
    passage = struct(*PASSAGE_KEY_COLUMNS).alias("passage")
    key = struct("doc_id", "content").alias("key")
    with scratch_tables() as keep:
        occurrences = materialize(
            candidates.select("anchor", passage, key, "start", "length")
        )
        repeated_windows = materialize(
            _find_repeated_windows(occurrences, texts, window, shard_bytes)
        )
        matches = salted_join(
            occurrences, repeated_windows, "passage", ["key", "start"]
        )
        start = matches.start + matches["first"]
        stop = matches.start + matches["last"] + window
        intervals = sort_array(
            collect_set(struct(start.alias("start"), stop.alias("stop")))
        )
        doc_intervals = matches.groupBy("key").agg(intervals.alias("covers"))
        spans = keep(
            materialize(
                doc_intervals.select(
                    "key", _merge_intervals(doc_intervals.covers).alias("spans")
                )
            )
        )
    docs_with_spans = sparse_left_join(keyed_docs, spans, "key")
    return docs_with_spans.select("document", coalesce("spans", array()).alias("spans"))


def bytes_outside_spans(whole_characters: bool = False) -> Column:
    """Return the text bytes outside the spans from :func:`find_repeated_spans`; empty for null text.

    A span boundary may fall inside a multi-byte character. Set ``whole_characters`` to drop the
    remaining bytes of that character as well.
    """

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text),
        ]
        parts = (
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and remove_spans(text, text_spans) for text, text_spans in rows],
            pa.binary(),
        )

    text = col("document.text").cast("binary")
    return coalesce(
        remove_spans_udf(when(size("spans") > 0, text), "spans"), text, lit(b"")
    )


def remove_repeated_spans(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every occurrence of each repeated window, dropping documents that become blank as a result."""
    has_spans = size("spans") > 0
    text = when(
        has_spans, bytes_outside_spans(whole_characters=True).cast("string")
    ).otherwise(col("document.text"))
    cleaned_docs = find_repeated_spans(docs, window).withColumn(
        "kept", explode(array(text))
    )
    return unpack_with_text(
        cleaned_docs.filter(~has_spans | col("kept").rlike(r"\S")), col("kept")
    )


def _find_repeated_windows(
    occurrences: DataFrame, texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the start offsets of each passage's ``first`` and ``last`` repeated windows, which always overlap."""
    passages = materialize(
        occurrences.groupBy("anchor", "passage.high", "passage.low", "length")
        .agg(count("*").alias("copies"), F.min(struct("key", "start")).alias("origin"))
        .select("anchor", *PASSAGE_KEY_COLUMNS, "length", "copies", "origin.*")
    )
    anchor_stats = passages.groupBy("anchor").agg(
        ceil(F.sum("length") / shard_bytes).alias("n_shards"),
        F.sum(col("length") - window + 1).alias("n_windows"),
    )
    hot_anchors, n_to_merge = materialize_measured(
        anchor_stats.filter(anchor_stats.n_shards > 1), F.sum("n_windows")
    )
    n_buckets = max(
        get_shuffle_partitions(texts), (n_to_merge or 0) * window // _BUCKET_BYTES
    )

    group = xxhash64("anchor", pmod("high", "n_shards")).alias("group")
    request = struct(
        group,
        isnotnull("n_shards").alias("split"),
        *PASSAGE_KEY_COLUMNS,
        "copies",
        "start",
        "length"
    )
    passages_by_doc = salted_join(
        passages, hot_anchors, "anchor", PASSAGE_KEY_COLUMNS, "left"
    ).groupBy("key")
    source_texts = prefilter(texts, passages, "key").dropDuplicates(["key"])
    doc_requests = source_texts.join(
        passages_by_doc.agg(collect_list(request).alias("requests")), "key"
    ).drop("key")
    search_fn = partial(
        search_shards, window=window, shard_bytes=shard_bytes, n_buckets=n_buckets
    )
    matches = (
        doc_requests.mapInArrow(extract_passages, EXTRACTED_PASSAGE_SCHEMA)
        .repartition(get_shuffle_partitions(texts), "group")
        .sortWithinPartitions("group", *PASSAGE_KEY_COLUMNS)
        .mapInArrow(search_fn, MATCH_SCHEMA)
        .repartition(get_shuffle_partitions(texts), "bucket")
        .sortWithinPartitions(isnotnull("run"), "bucket")
        .mapInArrow(partial(merge_buckets, window=window), MATCH_SCHEMA)
    )
    match_bounds = matches.groupBy(struct(*PASSAGE_KEY_COLUMNS)).agg(
        F.min("first"), F.max("last")
    )
    return match_bounds.toDF("passage", "first", "last")


def _merge_intervals(intervals: Column) -> Column:
    """Merge overlapping or adjacent intervals. Both starts and stops must be in ascending order."""
    opening = F.filter(
        intervals,
        lambda interval, i: ~is_true(interval.start <= get(intervals, i - 1).stop),
    )
    closing = F.filter(
        intervals,
        lambda interval, i: ~is_true(interval.stop >= get(intervals, i + 1).start),
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a.start.alias("start"), b.stop.alias("stop")),
    )
