import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmframe.llm import queries, queries_sql
from firmframe.llm.cell_verifier import NODE_TYPE, CellVerifier, with_root
from firmframe.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from firmframe.llm.partenum import SLOT_BITS, ShingleSets, compute_signatures
from tests.llm.corpora import documents, prose, with_conflicting_columns, generate_words
from tests.support import assert_matches_sql, create_df, losing_shuffles, collect_rows


def naive_shingle_sets(texts, n_words):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {tuple(w[i : i + n_words]) for i in range(max(len(w) - n_words + 1, bool(w)))}
        for w in tokenized
    ]


def naive_similar_pairs(sets, percent):
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    return [pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]]


def naive_components(sets, percent):
    labels = list(range(len(sets)))
    for a, b, _, _ in naive_similar_pairs(sets, percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles), label)
        for i, (shingles, label) in enumerate(zip(sets, labels))
    ]


def make_near_duplicate_texts():
    """Generate near-duplicate groups around the threshold, sliding windows, boilerplate and edge cases."""
    rng = random.Random(0)
    texts = [None, "", " \n", "one", "ONE", "one two", "É", "é", "a\xa0b", "a b"]
    for seed, length in enumerate((8, 30, 100, 100, 400)):
        for _ in range(25):
            words = generate_words(seed, length)
            for _ in range(rng.randrange(2 + length // 40)):
                words[rng.randrange(length)] = str(rng.random())
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_words(9, 300)[start : start + 120])
        for start in range(0, 150, 5)
    ]
    texts += [f"{prose(10, 100)} {prose(100 + n, n)}" for n in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def n_open(monkeypatch):
    """Record, per verification, how many unsettled members must be compared with their entire cell."""
    counts = []
    original_block_pairs = CellVerifier._block_pairs

    def block_pairs_spy(verifier, members):
        counts.append(members.filter("NOT settled").count())
        return original_block_pairs(verifier, members)

    monkeypatch.setattr(CellVerifier, "_block_pairs", block_pairs_spy)
    return counts


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 1 << 30),
)
def test_sets_at_threshold_share_a_signature(n_common, percent, split_ratio, seed):
    n_different = n_common * 100 // percent - n_common
    hashes = np.random.default_rng(seed).integers(
        1 << 64, size=n_common + n_different, dtype=np.uint64
    )
    n_left_only = int(split_ratio * n_different)
    pair = [np.sort(hashes[: n_left_only + n_common]), np.sort(hashes[n_left_only:])]
    sets = ShingleSets(np.concatenate(pair), np.array(list(map(len, pair))))
    is_boilerplate = np.zeros(1 << SLOT_BITS, bool)
    # Marking all shared shingles as boilerplate makes each set prefer signatures that the other lacks.
    is_boilerplate[np.intersect1d(*pair) >> np.uint64(64 - SLOT_BITS)] = seed % 2
    signatures, set_indices = compute_signatures(sets, percent, is_boilerplate)
    assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


@pytest.mark.parametrize(
    ("n_words", "percent", "block_shingles"), [(3, 90, 300), (5, 80, 1 << 18)]
)
def test_components_and_links_match_brute_force(
    spark, n_words, percent, block_shingles
):
    texts = make_near_duplicate_texts()
    sets = naive_shingle_sets(texts, n_words)
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, *texts)),
        n_words,
        percent,
        block_shingles,
    )
    assert collect_rows(
        join.components(), "doc_id", "n_shingles", "component_id"
    ) == naive_components(sets, percent)
    canonical_ids = {sets.index(shingles) for shingles in sets}
    assert collect_rows(join.links()) == [
        link
        for link in naive_similar_pairs(sets, percent)
        if canonical_ids.issuperset(link[:2])
    ]


def test_threshold_is_inclusive(spark):
    token_ranges = (range(92), range(102), range(200, 291), range(200, 302))
    docs = documents(spark, *(" ".join(map(str, tokens)) for tokens in token_ranges))
    actual = collect_rows(
        JaccardJoin(docs, 3, 90).components(), "doc_id", "n_shingles", "component_id"
    )
    assert actual == [(0, 90, 0), (1, 100, 0), (2, 89, 2), (3, 100, 3)]


def test_variants_similar_only_to_original_skip_cross_block_comparison(spark, n_open):
    rng = random.Random(0)
    texts = [" ".join(generate_words(1, 160))]
    for i in range(300):
        words = generate_words(1, 160)
        for position in rng.sample(range(3, 157, 3), 2 + i % 2):
            words[position] = str(rng.random())
        texts.append(" ".join(words))
    result = JaccardJoin(
        documents(spark, *texts), 3, 90, block_shingles=3000
    ).components()
    assert collect_rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == naive_components(naive_shingle_sets(texts, 3), 90)
    assert n_open == [0]


def test_large_groups_just_below_threshold_compare_only_boundary_members(spark, n_open):
    common = set(range(146))
    bridge = set(range(900, 906))
    group_shingles = [list(range(start, start + 12)) for start in (200, 300, 400)]
    groups = [0] * 70 + [1] * 60 + [2] * 60
    sets = [
        common - {i % 146} | {1000 + i, *group_shingles[group]}
        for i, group in enumerate(groups)
    ]
    # The most representative member is replicated to every block, so it must not be a bridging set.
    sets[0] = common | set(group_shingles[0])
    # These two bridging sets form the only edge between groups 1 and 2, and go to different blocks.
    sets += [common | bridge | set(group_shingles[group][:6]) for group in (1, 2)]
    input_rows = [
        (0, (0, i), len(shingles), sorted(shingles)) for i, shingles in enumerate(sets)
    ]
    cell = create_df(
        spark,
        f"cell long, node {NODE_TYPE}, size long, shingles array<long>",
        input_rows,
    )

    roots = CellVerifier(
        cell.drop("shingles"), cell.select("node", "shingles"), 90, 2000
    ).roots()
    assert collect_rows(
        with_root(cell, roots), "node.low", "size", "root.low"
    ) == naive_components(sets, 90)
    assert n_open == [2]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, at_scale):
    long_text = prose(1, 60_000)
    docs = documents(
        spark,
        None,
        None,
        long_text,
        long_text + " more",
        *[{"doc_id": 7, "text": prose(2)}] * 3,
        {"doc_id": 7, "text": prose(3)},
        {"doc_id": None, "text": prose(3).upper()},
        {"doc_id": None, "text": prose(4)},
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert deduplicated_df.dtypes == with_conflicting_columns(docs).dtypes
    expected = [
        (None, prose(4)),
        (0, None),
        (1, None),
        (2, long_text),
        *sorted([(7, prose(2)), (7, prose(3))]),
    ]
    assert collect_rows(deduplicated_df, "doc_id", "text") == expected


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.group_similar_documents(spark, data_dir)
    assert_matches_sql(result, data_dir, queries_sql.GROUP_SIMILAR_DOCUMENTS)


def test_query_recovers_from_lost_shuffle_output(spark, at_scale, data_dir):
    with losing_shuffles(spark):
        result = queries.group_similar_documents(spark, data_dir)
    assert_matches_sql(result, data_dir, queries_sql.GROUP_SIMILAR_DOCUMENTS)
