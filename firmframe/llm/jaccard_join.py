"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form one *node*, and nodes that share a PartEnum signature are
candidates. The signatures of a group of similar nodes are merged into one *cell*, so that each set is
shuffled for verification roughly once, regardless of how many signatures it has.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
)

from firmframe.llm.arrays import (
    to_list_array,
    digest_columns,
    find_runs,
    lengths_to_offsets,
    rebatch_by_text_bytes,
)
from firmframe.llm.cell_verifier import NODE_TYPE, CellVerifier, with_root
from firmframe.llm.columns import DOCUMENT_KEY_TYPE, document_key
from firmframe.llm.memory import limit_arrow_batches
from firmframe.llm.partenum import SLOT_BITS, build_shingle_sets, compute_signatures
from firmframe.llm.shared_keys import find_records_with_duplicate_keys
from firmframe.operators.joins import prefilter, salted_join, sparse_left_join
from firmframe.sources.workspace import (
    materialize,
    materialize_measured,
    release,
    scratch_tables,
)

# A hash slot is boilerplate if this many documents in a batch have it; the most frequent are broadcast.
# This only influences which signatures are chosen for a set, so it affects speed but never the result.
_BOILERPLATE_MIN_DOCS = 5
_MAX_BOILERPLATE_SLOTS = 1 << 19

_DOC_STATS_SCHEMA = (
    f"key {DOCUMENT_KEY_TYPE}, node {NODE_TYPE}, size long, frequent array<int>"
)
_SIGNATURE_SCHEMA = "cell long, tag long"
_SHINGLE_SCHEMA = f"node {NODE_TYPE}, shingles array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches pairs of ``docs`` for which 100 * intersection size >= ``percent`` * union size.

    A document's set is its distinct shingles of ``n_words`` words, after lowercasing A-Z and splitting on
    ASCII whitespace; a shorter document produces a single shingle. A null or blank text has an empty set
    and no matches. Duplicate rows match like any other copies, ``doc_id`` may be null, other columns are
    ignored, and empty input returns no rows. Shingles are compared by their 64-bit hashes.
    """

    docs: DataFrame
    n_words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold is a percentage above 0"
            )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest ID).

        ``class_id`` is the smallest ID with an identical set, and ``leads`` flags the component's first row.
        """
        with scratch_tables() as keep:
            doc_stats, classes, verifier = self._candidates()
            classes = materialize(with_root(classes, verifier.roots()))
            leaders = materialize(
                classes.groupBy("root").agg(F.min("first").alias("leader"))
            )
            labels = keep(
                materialize(
                    salted_join(classes, leaders, "root", ["node"]).drop("root")
                )
            )
            is_empty = keep(doc_stats)["size"] == 0
        empty_docs = doc_stats.filter(is_empty).withColumns(
            {"first": _doc_id_sort_key(), "leader": _doc_id_sort_key()}
        )
        return empty_docs.unionByName(
            salted_join(doc_stats.filter(~is_empty), labels, "node", ["key"])
        ).select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            col("leader.key.doc_id").alias("component_id"),
            col("first.key.doc_id").alias("class_id"),
            (col("leader.key") == col("key")).alias("leads"),
            "key",
        )

    def links(self) -> DataFrame:
        """Return all matches between distinct sets: ``class_a`` < ``class_b``, ``n_common``, ``n_union``."""
        with scratch_tables() as keep:
            _, classes, verifier = self._candidates()
            edges, class_ids = verifier.all_links(), classes.select(
                "node", "first.key.doc_id"
            )
            for join_col, salt_col in (("source", "target"), ("target", "source")):
                edges = salted_join(
                    materialize(edges),
                    class_ids.toDF(join_col, f"{join_col}_id"),
                    join_col,
                    [salt_col],
                )
            sorted_ids = sort_array(array("source_id", "target_id"))
            pairs = edges.select(
                sorted_ids[0].alias("class_a"),
                sorted_ids[1].alias("class_b"),
                "n_common",
                "n_union",
            )
            return keep(materialize(pairs))

    def _candidates(self) -> tuple[DataFrame, DataFrame, CellVerifier]:
        """Return each row's node, each node's ``first`` row, and a verifier for the candidate sets."""
        limit_arrow_batches(self.docs.sparkSession)
        texts = self.docs.select(document_key("text"), coalesce("text", lit(""))).toDF(
            "key", "text"
        )
        # A set needs about two signatures per shingle by which a matching set may differ, plus two.
        n_signatures = F.sum(
            2 + ceil(2 * col("size") * (100 - self.percent) / self.percent)
        )
        raw_stats = texts.mapInArrow(
            partial(_compute_doc_stats, n_words=self.n_words), _DOC_STATS_SCHEMA
        )
        doc_stats, n_signatures = materialize_measured(raw_stats, n_signatures)
        by_node = doc_stats.filter(doc_stats["size"] > 0).groupBy("node", "size")
        classes = materialize(by_node.agg(F.min(_doc_id_sort_key()).alias("first")))

        signature_fn = partial(
            _compute_signature_batch,
            n_words=self.n_words,
            percent=self.percent,
            boilerplate=_broadcast_boilerplate_slots(doc_stats),
        )
        shared_signatures = find_records_with_duplicate_keys(
            texts.drop("key"),
            signature_fn,
            _SIGNATURE_SCHEMA,
            n_signatures or 0,
            distinct=True,
        )
        cells = _merge_cells(shared_signatures).join(
            classes.withColumn("tag", classes.node.high), "tag"
        )
        members = materialize(cells.select("cell", "node", "size", "first.key"))

        # Storing every set would take twice the corpus size, so recompute the sets for candidates only.
        candidate_keys = members.select("key", "node").distinct()
        candidate_texts = (
            prefilter(texts, members, "key")
            .dropDuplicates(["key"])
            .join(candidate_keys, "key")
            .drop("key")
        )
        sets = materialize(
            candidate_texts.mapInArrow(
                partial(_compute_shingles, n_words=self.n_words), _SHINGLE_SCHEMA
            )
        )
        verifier = CellVerifier(
            members.drop("key"), sets, self.percent, self.block_shingles
        )
        return doc_stats, classes.drop("size"), verifier


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component. Rows without words are all kept."""
    with scratch_tables() as keep:
        components = JaccardJoin(docs, n_words, percent).components()
        key_counts = (
            components.filter(components.n_shingles > 0).groupBy("key", "leads").count()
        )
        duplicates = key_counts.filter(
            ~key_counts.leads | (key_counts["count"] > 1)
        ).drop("count")
        duplicates, n_duplicate_leaders = materialize_measured(
            duplicates, count_if("leads")
        )
        keep(duplicates)
    keyed = docs.select(
        document_key("text").alias("key"), struct("*").alias("document")
    )
    flagged = sparse_left_join(keyed, duplicates, "key")
    deduplicated = flagged.filter(isnull("leads"))
    if n_duplicate_leaders:
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by ID, with nulls last."""
    return struct(isnull("key.doc_id").alias("anonymous"), "key")


def _broadcast_boilerplate_slots(doc_stats: DataFrame) -> Broadcast:
    counts = doc_stats.select(explode("frequent").alias("slot")).groupBy("slot").count()
    slots = (
        counts.orderBy(desc("count"), "slot")
        .limit(_MAX_BOILERPLATE_SLOTS)
        .toArrow()["slot"]
    )
    return doc_stats.sparkSession.sparkContext.broadcast(slots.to_numpy())


def _merge_cells(members: DataFrame) -> DataFrame:
    """Merge cells by their smallest tag, then by that tag's smallest cell. Return ``cell`` and ``tag``."""
    members = materialize(members)
    for group_col, target_col in (("cell", "tag"), ("tag", "cell")):
        cell_mapping = materialize(
            members.groupBy(group_col).agg(F.min(target_col)).toDF("cell", "target")
        )
        remapped = (
            salted_join(members, cell_mapping, "cell", ["tag"])
            .select("target", "tag")
            .distinct()
        )
        previous = members
        members = materialize(remapped.toDF("cell", "tag"))
        release(previous, cell_mapping)
    return members


def _compute_doc_stats(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's node and set size. The last row of a batch also holds its frequent slots."""
    for docs in rebatch_by_text_bytes(batches):
        sets = build_shingle_sets(docs["text"], n_words)
        slots = np.sort(sets.slots())
        starts, counts = find_runs(slots)
        frequent_slots = slots[starts[counts >= _BOILERPLATE_MIN_DOCS]]
        yield pa.record_batch(
            {
                "key": docs["key"],
                "node": pa.record_batch(digest_columns(sets.each())).to_struct_array(),
                "size": sets.sizes,
                "frequent": to_list_array(np.zeros(len(docs)), frequent_slots),
            }
        )


def _compute_signature_batch(
    docs: pa.RecordBatch, n_words: int, percent: int, boilerplate: Broadcast
) -> pa.RecordBatch:
    """Emit each signature as its own cell, tagged with half the node ID, which suffices until verification."""
    is_boilerplate = np.zeros(1 << SLOT_BITS, bool)
    is_boilerplate[boilerplate.value] = True
    sets = build_shingle_sets(docs["text"], n_words)
    signatures, doc_indices = compute_signatures(sets, percent, is_boilerplate)
    return pa.record_batch(
        {"cell": signatures, "tag": digest_columns(sets.each())["high"][doc_indices]}
    )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_bytes(batches):
        sets = build_shingle_sets(docs["text"], n_words)
        shingles = to_list_array(
            lengths_to_offsets(sets.sizes), sets.hashes.view(np.int64)
        )
        yield pa.record_batch({"node": docs["node"], "shingles": shingles})
