"""Size checks for choosing between a simple plan and one that scales to large, skewed data.

They use Spark's optimizer statistics, which are derived from the source files and trigger no job.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Spark would process a table this small in one or two tasks anyway.
_SMALL_TABLE_BYTES = 2 << 20

# Maximum estimated size to broadcast; matches Spark's default threshold.
BROADCAST_THRESHOLD_BYTES = 10 << 20

_TARGET_PARTITION_BYTES = 4 << 20


def is_small(df: DataFrame, max_bytes: int = _SMALL_TABLE_BYTES) -> bool:
    """Return whether ``df`` is small enough to ignore skew. Always false if auto-broadcast is disabled."""
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= min(max_bytes, broadcast_threshold)


def broadcast_if_fits(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``max_bytes``; otherwise return ``df`` as is."""
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate partitions needed to use all cores and meet the target size, capped at shuffle partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(df),
        max(parallelism, estimate_size_bytes(df) // _TARGET_PARTITION_BYTES),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
