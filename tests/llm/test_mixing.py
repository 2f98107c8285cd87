from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from firmframe.llm import queries
from firmframe.llm.mixing import plan_source_mix, apply_mix_plan
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

REPORT_COLUMNS = ("doc_id", "size", "source_size", "target", "taken", "source")


def n_words(text):
    return len((text or "").encode().split())


def assert_meets_targets(report, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += n_words(doc["text"])
    pending_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while pending_weights:
        budget = sizes.total() - sum(targets.values())
        shares = {
            name: budget * weight / sum(pending_weights.values())
            for name, weight in pending_weights.items()
        }
        targets |= {
            name: 3 * sizes[name]
            for name in pending_weights
            if shares[name] > 3 * sizes[name]
        } or shares
        pending_weights = {
            name: weight
            for name, weight in pending_weights.items()
            if name not in targets
        }

    assert Counter(row[1] for row in report) == Counter(
        n_words(doc["text"]) for doc in docs
    )
    sampled_words = Counter()
    for _, size, source_size, target, taken, source in report:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= taken <= 3 * size
        sampled_words[source] += taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


def make_skewed_sources():
    """Build a corpus with a dominant source, several that hit the upsampling cap in turn, and an empty one."""
    counts = {"B": 2, "a": 150, "": 9, "\U00010000": 20, "\uffff": 30, None: 12}
    docs = [
        {"source": name, "text": prose(i, i % 50)}
        for name, n in counts.items()
        for i in range(n)
    ]
    edge_cases = [{"text": text} for text in (None, "a\xa0b\vc", prose(1, 3000))]
    edge_cases += [{"doc_id": None, "text": "x y"}] * 3
    return [
        *docs,
        *({"source": "a"} | doc for doc in edge_cases),
        {"source": "silent", "text": " "},
    ]


def test_mix_meets_targets_regardless_of_partitioning(spark, at_scale):
    docs = with_conflicting_columns(documents(spark, *make_skewed_sources()))
    report, repartitioned_report = (
        collect_rows(
            plan_source_mix(docs.repartition(n), (5, 2, 1)).documents, *REPORT_COLUMNS
        )
        for n in (1, 5)
    )
    assert_meets_targets(report, make_skewed_sources())
    assert report == repartitioned_report


def test_mixed_word_counts_match_plan(spark):
    docs = with_conflicting_columns(documents(spark, *make_skewed_sources()))
    plan = plan_source_mix(docs, (5, 2, 1), block_words=16)
    mixed_df = apply_mix_plan(docs, plan)
    planned_counts = Counter()
    actual_counts = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for doc_id, taken in collect_rows(plan.documents, "doc_id", "taken"):
        planned_counts[doc_id] += taken
    for doc_id, text, n_chars in collect_rows(mixed_df, "doc_id", "text", "n_chars"):
        actual_counts[doc_id] += n_words(text)
        assert n_chars == len(text)
    assert actual_counts == planned_counts


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs = documents(spark, "alone", *[{"doc_id": 7, "text": "again and again"}] * 403)
    mixed_df = apply_mix_plan(docs, plan_source_mix(docs, (1,)), copies_at_once=5)
    actual = collect_rows(mixed_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual] == collect_rows(docs)
    assert max(Counter(row[-1] for row in actual).values()) < 200


def test_every_schedule_prefix_matches_source_weights(spark):
    docs = documents(
        spark, *({"source": "abc"[i % 3], "text": prose(i, 80)} for i in range(90))
    )
    schedule = plan_source_mix(docs, (5, 2, 1), block_words=10).schedule
    blocks = collect_rows(schedule.groupBy("slot", "source").sum("n_words"))
    assert [size for _, _, size in blocks] == [10] * 720
    block_counts = Counter()
    for n_blocks, (_, source, _) in enumerate(blocks, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - n_blocks * weight / 8) < 3
            for name, weight in zip("abc", (5, 2, 1))
        )


def test_corpus_without_words_has_zero_allocations(spark):
    plan = plan_source_mix(documents(spark, None, " "), (5, 2, 1))
    assert collect_rows(plan.documents, *REPORT_COLUMNS) == [
        (0, 0, 0, 0.0, 0, "web"),
        (1, 0, 0, 0.0, 0, "web"),
    ]


def test_mix_sources_query_meets_targets(spark, data_dir):
    assert_meets_targets(
        collect_rows(queries.mix_sources(spark, data_dir)),
        read_stored_rows(data_dir, "documents"),
    )
