"""Shared vector search utilities: tiled search of rows against queries, and top-k merging.

Vector tables have ``vec_id`` and ``embedding`` columns. Shorter vectors are treated as zero-padded,
and rows with the same id are treated as one item, scored by its best-matching vector.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from firmframe.llm.arrays import to_list_array, indices_within_ranges, find_runs

# Vector ids and a matrix with one row per id.
Vectors = tuple[np.ndarray, np.ndarray]

# The query id, vector id and score of each hit.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Searches the rows it was built for and returns a superset of each query's top ``k`` hits.
SearchFn = Callable[[Vectors, int], Hits]

# Approximate block size limit in components. Charging a minimum width also caps the vectors per block.
_BLOCK_COMPONENTS, _LEAST_WIDTH = 1 << 20, 64

# Number of scores a task holds in memory at a time.
_SCORES_AT_ONCE = 1 << 21


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return distinct ``vec_id`` and ``embedding`` rows with a non-null id and only finite components."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = df.filter(isnotnull("vec_id") & is_finite)
    return valid_df.select(col("vec_id").cast("long"), "embedding").distinct()


def to_numpy_vectors(rows: pa.Table | pa.RecordBatch, n_dimensions: int) -> Vectors:
    """Convert Arrow rows to ids and a 64-bit matrix, zero-padded or truncated to ``n_dimensions``."""
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    width = max(n_dimensions, lengths.max(initial=0))
    matrix = np.zeros(
        (len(embeddings), width), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(width) < lengths[:, None]] = values
    return rows["vec_id"].to_numpy(), matrix[:, :n_dimensions]


def search_in_tiles(
    rows: DataFrame,
    queries: DataFrame,
    make_search_fn: Callable[[Vectors], SearchFn],
    k: int,
    score_type: str,
    tile_rows: int,
    tile_queries: int,
) -> DataFrame:
    """Search each query against the rows with the same ``list_id``. The number of lists must be bounded.

    Each list's rows and queries are hash-partitioned into blocks, and a task processes one pair of
    blocks (a tile) at a time, so lists can be any size. A vector is shuffled once per block of the
    other side, so blocks grow beyond ``tile_rows`` and ``tile_queries`` once there are enough tiles
    for all cores. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    target_blocks = math.ceil(
        2 * math.sqrt(rows.sparkSession.sparkContext.defaultParallelism)
    )
    n_row_blocks, n_query_blocks = (
        df.groupBy("list_id").agg(_n_blocks(size, target_blocks).alias(f"n_{name}"))
        for df, size, name in (
            (rows, tile_rows, "row_block"),
            (queries, tile_queries, "query_block"),
        )
    )
    block_counts = broadcast(n_row_blocks.join(n_query_blocks, "list_id"))

    def group_by_tile(df: DataFrame, block_col: str, other_col: str) -> GroupedData:
        row_hash = xxhash64("vec_id", "embedding")
        bucketed = df.join(block_counts, "list_id").withColumn(
            block_col, pmod(row_hash, f"n_{block_col}")
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), col(f"n_{other_col}") - 1))
        )
        tile = xxhash64("list_id", "row_block", "query_block")
        return replicated.select(tile.alias("tile"), "vec_id", "embedding").groupBy(
            "tile"
        )

    def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        blocks = (row_block, query_block)
        if not all(map(len, blocks)):
            return _hit_arrow_schema(score_type).empty_table()
        width = max(
            block["embedding"].combine_chunks().value_lengths().to_numpy().max()
            for block in blocks
        )
        width, batch_size = max(1, width), max(1, _SCORES_AT_ONCE // len(row_block))
        search = make_search_fn(to_numpy_vectors(row_block, width))
        batches = query_block.combine_chunks().to_batches(batch_size)
        return pa.Table.from_batches(
            [
                select_top_hits(search(to_numpy_vectors(batch, width), k), k)
                for batch in batches
            ]
        )

    tiles = group_by_tile(rows, "row_block", "query_block").cogroup(
        group_by_tile(queries, "query_block", "row_block")
    )
    return merge_hits(tiles.applyInArrow(search_tile, hit_schema_ddl(score_type)), k)


def hit_schema_ddl(score_type: str) -> str:
    return f"query_id long, vec_id array<long>, score array<{score_type}>"


def select_top_hits(hits: Hits, k: int) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct hits in rank order; ties go to the smaller id."""
    query_ids, vec_ids, scores = hits
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[find_runs(query_ids[order], vec_ids[order])[0]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[indices_within_ranges(find_runs(query_ids[order])[1]) < k]
    starts, _ = find_runs(query_ids[order])
    hit_columns = {
        "vec_id": to_list_array(starts, vec_ids[order]),
        "score": to_list_array(starts, scores[order]),
    }
    return pa.record_batch({"query_id": query_ids[order[starts]], **hit_columns})


def merge_hits(partial_hits: DataFrame, k: int) -> DataFrame:
    """Merge per-tile :func:`select_top_hits` results into a ranked top ``k``, one batch at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            parts = [_flatten_hits(rows) for rows in (*carryover, batch)]
            top_hits = select_top_hits(tuple(map(np.concatenate, zip(*parts))), k)
            carryover = [top_hits[-1:]]
            yield top_hits[:-1]
        yield from carryover

    by_query = partial_hits.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(merge_partition, partial_hits.schema)
    ranked = merged.select(
        "query_id", posexplode(arrays_zip("vec_id", "score")).alias("place", "hit")
    )
    return ranked.select("query_id", (col("place") + 1).alias("rank"), "hit.*")


def _n_blocks(vectors_per_block: int, target_blocks: int) -> Column:
    """Return an aggregate for the block count, capped at ``target_blocks`` unless memory requires more."""
    n_components = F.sum(greatest(F.size("embedding"), lit(_LEAST_WIDTH)))
    blocks_for_parallelism = least(
        ceil(count("*") / vectors_per_block), lit(target_blocks)
    )
    return greatest(blocks_for_parallelism, ceil(n_components / _BLOCK_COMPONENTS))


def _hit_arrow_schema(score_type: str) -> pa.Schema:
    arrow_type = {"long": pa.int64(), "double": pa.float64()}[score_type]
    return pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "score": pa.list_(arrow_type),
        }
    )


def _flatten_hits(batch: pa.RecordBatch) -> Hits:
    query_ids = np.repeat(
        batch["query_id"].to_numpy(), batch["vec_id"].value_lengths().to_numpy()
    )
    return (
        query_ids,
        batch["vec_id"].flatten().to_numpy(),
        batch["score"].flatten().to_numpy(),
    )
