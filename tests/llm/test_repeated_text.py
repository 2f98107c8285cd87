import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmframe.llm import queries
from firmframe.llm.repeated_text import (
    find_repeated_spans,
    bytes_outside_spans,
    remove_repeated_spans,
)
from firmframe.llm.suffix_array import compute_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import losing_shuffles, collect_rows

PARTS = [b"\0", b"a", b"ab" * 40, b"\xff", b"a" * 70]


def naive_remove_repeats(texts, window):
    """Yield the repeated spans and remaining bytes of each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def assert_matches_naive(docs_df, window, **options):
    rows = (
        find_repeated_spans(docs_df, window, **options)
        .select("document.text", "spans", bytes_outside_spans())
        .collect()
    )
    texts = [text for text, _, _ in rows]
    assert Counter(texts) == Counter(
        text for (text,) in docs_df.select("text").collect()
    )
    actual = [
        (list(map(tuple, spans)), bytes(remaining)) for _, spans, remaining in rows
    ]
    assert actual == list(naive_remove_repeats(texts, window))


@settings(deadline=None)
@given(st.lists(st.sampled_from(PARTS), min_size=1), st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_naive(parts, limit):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a : a + limit], text[b : b + limit]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == [0, *expected_lcp]


@given(
    st.lists(
        st.sets(
            st.sampled_from([b"a\0", b"a ", b"\0\0", b"\xffa", b"ab", b"b\0"]),
            min_size=1,
        )
    )
)
def test_merge_runs_finds_all_records_with_shared_prefixes(prefix_sets):
    dtype = [("prefix", "S2"), ("run", "i4")]
    sorted_runs = [
        np.array([(p, run_id) for p in sorted(prefixes)], dtype)
        for run_id, prefixes in enumerate(prefix_sets)
    ]
    records = [record for run in sorted_runs for record in run.tolist()]
    counts = Counter(prefix for prefix, _ in records)
    actual = {record for batch in merge_runs(sorted_runs) for record in batch.tolist()}
    assert actual == {record for record in records if counts[record[0]] > 1}


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark, at_scale):
    passage = prose(1, 200)
    repeated_text = prose(2, 90)
    docs_df = documents(
        spark,
        None,
        "",
        "short",
        "short",
        f"1{passage[:400]}2",
        f"3{passage[:400]}4{passage[500:899]}5",
        f"6{passage[500:899]}7",
        f"{repeated_text}|{repeated_text}",
        "z" * 400,
        "y" * 401,
        "ab" * 100_000 + prose(3, 20_000),
        "é" + prose(4, 60, "sr") + "é",
        "ũ" + prose(4, 60, "sr") + "è",
        *[{"doc_id": 50, "text": prose(5)}] * 2,
        {"doc_id": 50, "text": prose(6)},
        {"doc_id": None, "text": prose(7) + repeated_text},
    )
    assert_matches_naive(with_conflicting_columns(docs_df), 400)


@pytest.mark.parametrize("window", [2, 9, 16])
def test_finds_repeats_when_anchor_is_split_across_shards(spark, at_scale, window):
    rng = random.Random(window)
    alphabet = {2: [chr(code) for code in range(33, 127)], 9: "abc", 16: "ab"}[window]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(40)]
    assert_matches_naive(documents(spark, *texts), window, shard_bytes=2 * window)


def test_span_removal_preserves_valid_utf8_and_drops_newly_blank_documents(spark):
    shared_text = prose(1, 40, "sr")
    docs_df = documents(
        spark,
        f"a é{shared_text}é b",
        f"c ũ{shared_text}è d",
        f" {shared_text}\n",
        None,
        "",
    )
    cleaned_df = remove_repeated_spans(with_conflicting_columns(docs_df), 100)
    assert cleaned_df.dtypes == with_conflicting_columns(docs_df).dtypes
    assert collect_rows(cleaned_df, "text", "n_chars") == [
        (None, 0),
        ("", 0),
        ("a  b", 4),
        ("c  d", 4),
    ]


def test_measure_repeated_text_matches_naive_despite_shuffle_loss(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents")
    expected = []
    for doc, (spans, remaining) in zip(
        docs, naive_remove_repeats([doc["text"] for doc in docs], 400)
    ):
        n_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc["doc_id"], len(remaining) + n_removed, n_removed, len(spans), digest)
        )
    assert collect_rows(queries.measure_repeated_text(spark, data_dir)) == sorted(
        expected
    )
    with losing_shuffles(spark):
        assert collect_rows(queries.measure_repeated_text(spark, data_dir)) == sorted(
            expected
        )
