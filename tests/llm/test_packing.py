import zlib
from collections import Counter
from functools import cache
from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from firmframe.llm import queries
from firmframe.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from firmframe.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from firmframe.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_tokens import whole_text_ids
from tests.support import collect_rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


@cache
def fewest_bins(sizes, rooms, capacity):
    """Return the minimum bin count by trying each item in every open bin and in a new one."""
    if not sizes:
        return len(rooms)
    placements = (
        [*rooms[:i], room - sizes[0], *rooms[i + 1 :]]
        for i, room in enumerate((*rooms, capacity))
    )
    return min(
        fewest_bins(sizes[1:], tuple(sorted(free)), capacity)
        for free in placements
        if min(free) >= 0
    )


def naive_token_chunks(text, capacity):
    ids = np.array([*whole_text_ids(WORD_TOKENIZER_FILE)(text or ""), 0], "<u4")
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


def assert_packed_without_gaps(packed_df, capacity):
    """Assert that pieces are contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 16), min_size=1, max_size=11),
    st.sampled_from([30, 31]),
)
def test_bin_completion_is_optimal_given_enough_steps(sizes, capacity):
    bins = pack_by_bin_completion(sizes, capacity, 10**7)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= capacity
    assert (
        bin_count_lower_bound(sizes, capacity)
        <= len(bins)
        == fewest_bins(tuple(sorted(sizes)[::-1]), (), capacity)
    )
    fewest_bins.cache_clear()


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [4, 4, 3, 3, 3, 3] * 50
    assert (
        len(best_fit_decreasing(sizes, 10)),
        len(pack_by_bin_completion(sizes, 10, 10**6)),
    ) == (117, 100)
    assert pack_by_bin_completion(sizes, 10, 0) == best_fit_decreasing(sizes, 10)


def test_packing_round_trips_edge_case_rows(spark, at_scale):
    texts = [
        None,
        "",
        "a " * 31,
        "a " * 32,
        prose(1, 3000),
        *(prose(n, n % 12) for n in range(100)),
    ]
    input_docs = [*texts, *[{"doc_id": None, "text": "twice"}] * 2]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, *input_docs)),
        tokenizer_path(WORD_TOKENIZER_FILE),
        32,
    )
    packed_df = pack_pieces(pieces_df, 32, shard_pieces=100)
    assert_packed_without_gaps(packed_df, 32)
    unpacked = Counter(
        (doc_id, ids[4 * start : 4 * stop])
        for _, ids, doc_ids, offsets in collect_rows(assemble_sequences(packed_df))
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], 32])
    )
    source_rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    assert unpacked == Counter(
        (doc_id, ids)
        for doc_id, text in source_rows
        for ids in naive_token_chunks(text, 32)
    )


def test_pack_documents_packs_all_pieces_into_fewest_sequences(spark, data_dir):
    packed_df = queries.pack_documents(spark, data_dir)
    expected = sorted(
        (doc["doc_id"], piece, piece * 2048, len(ids) // 4, zlib.crc32(ids))
        for doc in read_stored_rows(data_dir, "documents")
        for piece, ids in enumerate(naive_token_chunks(doc["text"], 2048))
    )
    assert (
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert assert_packed_without_gaps(packed_df, 2048) == bin_count_lower_bound(
        [piece[3] for piece in expected], 2048
    )
