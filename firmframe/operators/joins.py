"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from firmframe.operators.sizing import estimate_size_bytes, is_small

# A key outside the 10,000 most frequent holds at most 0.01% of the rows and needs no salting.
_HOT_KEYS = 10_000

# Maximum shards per key, which also caps the replication of matching rows on the other side.
_MAX_SHARDS = 10_000

# Maximum number of 64-bit words in the prefilter bitmap, regardless of input size.
_BITMAP_WORDS = 1 << 20

# Compressed size of about six million keys, which set a tenth of a bitmap's bits.
_BITMAP_INPUT_BYTES = 64 << 20
_MAX_BITMAPS = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = 50_000,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``left`` across multiple tasks.

    Rows with a hot key are assigned to shards by a hash of ``spread_by``, and only the matching rows
    of ``right`` are replicated to each shard. The result equals that of a plain join. ``left`` is read
    twice, so it should be a scan or materialized.
    """
    if is_small(left):
        return left.join(right, key, how)
    if is_small(right):
        return left.join(broadcast(right), key, how)
    shards_per_key = least(ceil(col("count") / rows_per_shard), lit(_MAX_SHARDS))
    hot_keys = broadcast(
        left.groupBy(xxhash64(key).alias("_key_hash"))
        .count()
        .filter(col("count") > rows_per_shard)
        .orderBy(desc("count"), "_key_hash")
        .limit(_HOT_KEYS)
        .select("_key_hash", shards_per_key.alias("_shards"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_shard_counts = df.withColumn("_key_hash", xxhash64(key)).join(
            hot_keys, "_key_hash", "left"
        )
        return with_shard_counts.withColumn("_shard", salt).drop("_key_hash", "_shards")

    n_shards = coalesce("_shards", lit(1))
    salted_left = with_salt(left, pmod(xxhash64(*spread_by), n_shards))
    replicated_right = with_salt(right, explode(sequence(lit(0), n_shards - 1)))
    # Force a sort-merge join: broadcasting the left side would put all shards of a key back in one task.
    return salted_left.join(replicated_right.hint("merge"), [key, "_shard"], how).drop(
        "_shard"
    )


def hash_to_bitmask(*values: Column | str) -> Column:
    """Return a 64-bit mask with one bit set, chosen by a hash of the values."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*values), lit(64))
    )


def estimate_bitmap_count(filter_keys: DataFrame) -> int:
    """Estimate how many bitmaps to split the keys across for :func:`prefilter` to stay selective."""
    return min(
        _MAX_BITMAPS, 1 + estimate_size_bytes(filter_keys) // _BITMAP_INPUT_BYTES
    )


def prefilter(df: DataFrame, filter_keys: DataFrame, *key: str) -> DataFrame:
    """Drop most rows whose key is not in ``filter_keys``, without shuffling ``df``.

    The keys are hashed into a broadcast bitmap of bounded size. Matching rows are always kept, and
    false positives are rare for up to millions of keys. Far beyond that, the bitmap saturates and
    every row passes, so this is only an optimization and must be followed by an exact join.
    """
    return _join_with_bitmap(df, filter_keys, key, "left_semi")


def get_prefilter_rejects(
    df: DataFrame, filter_keys: DataFrame, *key: str
) -> DataFrame:
    """Return exactly the rows that :func:`prefilter` drops."""
    return _join_with_bitmap(df, filter_keys, key, "left_anti")


def sparse_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join wide rows with minimal shuffling when most of them have no match.

    Only rows that pass :func:`prefilter` are shuffled, and they are not sorted. Both sides are read
    twice, so they should be scans or materialized.
    """
    joined = prefilter(left, right, key).join(right.hint("shuffle_hash"), key, "left")
    return joined.unionByName(
        get_prefilter_rejects(left, right, key), allowMissingColumns=True
    )


def _join_with_bitmap(
    df: DataFrame, filter_keys: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    word_index = pmod(xxhash64(*key), lit(_BITMAP_WORDS))
    bitmask = hash_to_bitmask(*key)
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bitmask) != 0)
    return df.join(broadcast(bitmap), is_set, how)
