"""Pack documents into training sequences, splitting only those longer than a sequence."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from firmframe.llm.arrays import (
    indices_within_ranges,
    lengths_to_offsets,
    rebatch_by_text_bytes,
)
from firmframe.llm.bin_completion import Bin, pack_by_bin_completion
from firmframe.llm.columns import sanitized_text
from firmframe.llm.tokenizing import LOOKUP_BYTES, broadcast_encoder
from firmframe.sources.workspace import materialize_measured


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` as little-endian uint32 values. The last piece may be shorter, and a null or empty
    text yields only ``eos_id``. Every row is treated as a separate document, even if it is a duplicate
    or has a null id; other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, n_tokens = encoder().encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(n_tokens), eos_id).astype("<u4")
        n_tokens = n_tokens + 1
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = indices_within_ranges(n_pieces)
        lengths = np.minimum(capacity, n_tokens[doc_idx] - piece_idx * capacity)
        offsets = np.append(0, np.cumsum(lengths) * token_ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "token_ids": pa.Array.from_buffers(
                    pa.binary(), len(piece_idx), buffers
                ),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(tokenize_batch, rebatch_by_text_bytes(batches, LOOKUP_BYTES))

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 200,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's ``sequence_id`` and contiguous ``offset``.

    Pieces need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are kept.
    They are distributed round-robin into shards of about ``shard_pieces``, so every shard has the
    length distribution of the whole corpus and adds at most a fraction of a sequence of overhead.
    Within a shard, best fit gives the initial solution, and bin completion improves it until a waste
    bound or the search proves it optimal, or the ``steps_per_piece`` budget is exhausted. All pieces
    are packed either way. Ties on length are broken by ``doc_id``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Unlike hash partitioning, round-robin assignment avoids skew from heavily duplicated rows.
    round_robin_key = monotonically_increasing_id() + F.hash(spark_partition_id())
    numbered = pieces.select(struct("*").alias("row"), round_robin_key.alias("turn"))
    materialized, n_pieces = materialize_measured(numbered, count("*"))
    n_shards = max(1, -(-n_pieces // shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        rows = shard["row"].combine_chunks()
        sort_keys = [
            rows.field(name).to_numpy(False) for name in ("piece", "doc_id", "length")
        ]
        rows = rows.take(np.lexsort(sort_keys))
        bins = pack_by_bin_completion(
            rows.field("length").to_pylist(), capacity, steps_per_piece * shard_pieces
        )
        bin_idx, offsets = _item_placements_by_size(bins)
        return pa.table(
            {
                "row": rows,
                "sequence_id": bin_idx * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    schema = (
        StructType([materialized.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    shards = materialized.select(
        "row", pmod("turn", lit(n_shards)).alias("shard")
    ).groupBy("shard")
    return shards.applyInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and list its pieces' ``doc_ids`` and ``offsets`` in order."""
    members = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "members.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select("sequence_id", token_ids, "members.doc_id", "members.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _item_placements_by_size(bins: list[Bin]) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of every item, in ascending order of item size."""
    n_items = np.fromiter(map(len, bins), np.int64)
    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_idx = np.repeat(np.arange(len(bins)), n_items)
    starts = lengths_to_offsets(sizes)
    offsets = starts - starts[lengths_to_offsets(n_items)][bin_idx]
    order = np.argsort(sizes, kind="stable")
    return bin_idx[order], offsets[order]
