"""Size-bounded sampling for model fitting."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, floor, lit, log2, shiftrightunsigned

# Sampling rates are log-spaced with 16 steps per power of two, down to one row in 2**63.
_STEPS_PER_OCTAVE = 16
_MAX_STRATA = 1000


def bounded_sample(
    df: DataFrame,
    row_hash: Column,
    cost: Column,
    budget: int,
    stratum: Column | None = None,
) -> DataFrame:
    """Sample the rows with the lowest ``row_hash``, up to a total ``cost`` of ``budget``.

    Rows with the same hash and cost count only once, so the caller should deduplicate the sample.
    The budget is split equally among the non-null values of ``stratum``, and each stratum keeps its
    first row even if it exceeds the budget. Thresholds come from an aggregation, so the sample itself
    is just a filter.
    """
    stratum = lit("all") if stratum is None else stratum
    hash_bin = floor(_STEPS_PER_OCTAVE * log2(shiftrightunsigned(row_hash, 1) + 1.0))
    distinct_df = (
        df.select(stratum, hash_bin, row_hash, cost)
        .toDF("stratum", "step", "luck", "cost")
        .distinct()
    )
    histogram = distinct_df.groupBy("stratum", "step").sum("cost")
    bins = sorted(histogram.take(_MAX_STRATA * 64 * _STEPS_PER_OCTAVE))
    n_strata = len({name for name, _, _ in bins})
    if n_strata > _MAX_STRATA:
        raise ValueError(f"A sample can have at most {_MAX_STRATA} strata")
    cumulative_cost, thresholds = Counter(), {}
    for name, bin_index, bin_cost in bins:
        cumulative_cost[name] += bin_cost
        if name not in thresholds or cumulative_cost[name] * n_strata <= budget:
            thresholds[name] = bin_index
    if not thresholds:
        return df.limit(0)
    threshold_map = create_map(
        *(lit(value) for pair in thresholds.items() for value in pair)
    )
    return df.filter(hash_bin <= threshold_map[stratum])
