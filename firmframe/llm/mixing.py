"""Mix sources to target weights with a low-discrepancy schedule, using only Spark SQL.

Each source is a stream of its documents in random order, repeated as needed to reach its target and
split into blocks with equal word counts. Slot i of the training run takes the next block of the source
whose range contains the i-th van der Corput point, so every window of the run has the target mix.
No step requires a source, or the list of sources, to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from firmframe.llm.columns import document_key, unpack_with_text
from firmframe.operators.joins import salted_join
from firmframe.operators.ordered import GroupOrder, with_global_running_totals
from firmframe.operators.sizing import get_shuffle_partitions
from firmframe.sources.workspace import materialize, materialize_measured

_ASCII_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their training order.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, the source's
    ``target``, ``taken`` (words sampled, including repeats), ``source`` and ``key``. ``schedule`` has one
    row per document span within a block: ``slot`` and ``offset``, which define the training order,
    ``source``, ``doc_id``, ``epoch``, ``first_word``, ``n_words`` and ``key``.
    """

    documents: DataFrame
    schedule: DataFrame


def plan_source_mix(
    docs: DataFrame,
    weights: Sequence[float],
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with the same total word count as ``docs``, splitting words on ASCII whitespace.

    The positive ``weights`` are assigned round-robin to sources in code point order, with null last.
    A target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.
    Each source contributes its target, rounded to whole words, so at most one of its documents is truncated.
    A null or empty text has size 0 and is not sampled. Every row counts, including duplicates and rows
    without an ID. The plan depends only on the rows and ``seed``; empty input gives an empty plan.
    """
    size = coalesce(
        regexp_count("document.text", lit(f"[^{_ASCII_WHITESPACE}]+")), lit(0)
    ).cast("long")
    doc_sizes = _with_document_key(docs).select(
        "key", "document.source", size, monotonically_increasing_id()
    )
    doc_sizes = materialize(doc_sizes.toDF("key", "source", "size", "row"))
    sources = _with_targets(_compute_source_weights(doc_sizes, weights), max_epochs)
    sources = materialize(sources.withColumn("quota", F.round("target").cast("long")))

    streams = _build_source_streams(doc_sizes, sources, seed)
    blocks = _split_into_blocks(streams, max_epochs, block_words)
    scheduled = blocks.join(
        _schedule_slots(sources, block_words), ["source_number", "block"]
    )
    sampled_counts = scheduled.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = streams.join(sampled_counts, "row", "left").fillna({"taken": 0})
    return MixPlan(
        documents.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source", "key"
        ),
        scheduled.select(
            "slot",
            "offset",
            "source",
            "key.doc_id",
            "epoch",
            "first_word",
            "n_words",
            "key",
        ),
    )


def apply_mix_plan(
    docs: DataFrame, plan: MixPlan, copies_at_once: int = 1000
) -> DataFrame:
    """Repeat each row of ``docs`` as specified by ``plan``, truncating the text of partial copies.

    Rows that need more than ``copies_at_once`` copies are replicated across multiple tasks.
    """
    taken, size = col("taken"), col("size")
    remaining_words = explode(sequence(taken, lit(1), -size))
    partial_size = when(col("words") < size, col("words").cast("int"))
    copies = (
        plan.documents.filter(taken > 0)
        .withColumn("words", remaining_words)
        .groupBy("key", partial_size.alias("part"))
    )
    copies, max_copies = materialize_measured(copies.count(), F.max("count"))
    # Duplicate rows share a key, so ``copies`` already includes the copies for all of them.
    selected = _with_document_key(docs).dropDuplicates(["key"]).join(copies, "key")
    if (max_copies or 0) > copies_at_once:
        selected = _split_skewed_counts(selected, copies_at_once)
    repeated = selected.withColumn("copy", explode(sequence(lit(1), "count")))
    text = col("document.text")
    words = split(text, f"(?<=[^{_ASCII_WHITESPACE}])(?=[{_ASCII_WHITESPACE}])")
    truncated_text = when(isnull("part"), text).otherwise(
        array_join(F.slice(words, 1, "part"), "")
    )
    return unpack_with_text(repeated, truncated_text)


def _split_skewed_counts(df: DataFrame, limit: int) -> DataFrame:
    """Split rows whose ``count`` exceeds ``limit`` into rows within it, spread across all partitions."""
    count = col("count")
    remaining = explode(sequence(count, lit(1), lit(-limit)))
    skewed = df.filter(count > limit).withColumn("left", remaining)
    repartitioned = skewed.repartition(get_shuffle_partitions(df), "key", "left")
    split_rows = repartitioned.withColumn("count", least("left", lit(limit))).drop(
        "left"
    )
    return df.filter(count <= limit).unionByName(split_rows)


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct and add a ``key`` shared only by identical rows."""
    packed = docs.select("doc_id", struct("*").alias("document"))
    metadata_json = to_json(packed.document.dropFields("text"))
    return packed.select(
        document_key("document.text", metadata_json).alias("key"), "document"
    )


def _compute_source_weights(
    doc_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return each source's ``source_size``, 1-based ``source_number`` and ``weight``."""
    if not weights or min(weights) <= 0:
        raise ValueError("Weights must be positive")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sort_cols = {"unnamed": isnull("source"), "name": coalesce("source", lit(""))}
    ranked = with_global_running_totals(
        materialize(sources.withColumns(sort_cols)),
        list(sort_cols),
        source_number=lit(1),
    )
    weight_index = ((col("source_number") - 1) % len(weights)).cast("int")
    return ranked.drop(*sort_cols).withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    )


def _with_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Raises the words per unit of weight until the targets sum to the total, holding capped sources at
    their ``max_epochs`` limit.
    """
    size = col("source_size")
    weight = col("weight")
    sources, (total_words, uncapped_weight) = materialize_measured(
        sources, struct(F.sum(size), F.sum(weight))
    )
    level, capped_words = 0.0, 0
    while (
        uncapped_weight
        and (next_level := (total_words - capped_words) / uncapped_weight) > level
    ):
        level = next_level
        is_capped = weight * level > max_epochs * size
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_epochs * size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
    return sources.withColumn("target", least(weight * level, max_epochs * size))


def _build_source_streams(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Join documents to their source and add ``end``, the cumulative word count in the source's stream."""
    # Wrap the join key in a struct to make the join null-safe.
    doc_sizes, sources = (
        df.withColumn("origin", struct("source")) for df in (doc_sizes, sources)
    )
    joined = salted_join(doc_sizes, sources.drop("source"), "origin", ["row"])
    randomized = joined.drop("origin").withColumn("luck", xxhash64(lit(seed), "key"))
    stream_order = GroupOrder("source_number", ["luck", "row"])
    return stream_order.with_running_totals(
        stream_order.slice(randomized), end=col("size")
    )


def _split_into_blocks(
    streams: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document into one span per ``block`` of its source's stream, up to the quota."""
    start = col("epoch") * col("source_size") + col("end") - col("size")
    stop = least(start + col("size"), "quota")
    first_block, last_block = (
        call_function("div", pos, lit(block_words)) for pos in (start, stop - 1)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_cols = {
        "offset": span_start - block_start,
        "first_word": span_start - start,
        "n_words": least(stop, block_start + block_words) - span_start,
    }
    return (
        streams.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(start < stop)
        .withColumn("block", explode(sequence(first_block, last_block)))
        .withColumns(span_cols)
    )


def _schedule_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, its 0-based rank among that source's slots.

    The first 2**n van der Corput points are all multiples of 2**-n, so every source gets exactly its
    number of blocks. Points beyond the last source's range are skipped.
    """
    ranges = sources.select(
        "source_number", ceil(col("quota") / block_words).alias("n_blocks")
    )
    ranges = with_global_running_totals(
        ranges.filter(ranges.n_blocks > 0), ["source_number"], high=col("n_blocks")
    )
    totals = struct(coalesce(F.max("high"), lit(0)), F.count("*"))
    ranges, (n_blocks, n_sources) = materialize_measured(ranges, totals)

    n_bits = max(1, (n_blocks - 1).bit_length())
    bit_reversed = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("long")
    points = (
        sources.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
    )

    # Equal-width bins turn the range join into an equi-join without a hot key.
    bin_bits = min(12, (n_blocks // max(1, n_sources)).bit_length())
    first_point = col("high") - col("n_blocks")
    last_point = col("high") - 1
    bins = explode(
        sequence(shiftright(first_point, bin_bits), shiftright(last_point, bin_bits))
    )
    slots = (
        points.withColumn("cell", shiftright("point", bin_bits))
        .join(ranges.withColumn("cell", bins), "cell")
        .filter(col("point").between(first_point, last_point))
        .select("source_number", "slot")
    )
    slot_order = GroupOrder("source_number", ["slot"])
    ranked = slot_order.with_running_totals(slot_order.slice(slots), rank=lit(1))
    return ranked.select("source_number", "slot", (col("rank") - 1).alias("block"))
