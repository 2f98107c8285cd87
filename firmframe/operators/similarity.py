"""Find near-duplicate company names with an exact similarity join that avoids comparing all pairs.

Names are represented as trigram sets and compared by Jaccard similarity. With each set sorted by
ascending frequency, two sets with enough overlap have their first few shared trigrams in both prefixes
(prefix filtering: Bayardo et al., "Scaling Up All Pairs Similarity Search"). The vocabulary is too small
for one trigram to be selective in a large register, so candidate pairs must share several prefix
trigrams (Wang et al., "Local Similarity Search for Unstructured Text"). Common words such as 'DOO'
sort last and generate no candidates.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    conv,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmframe.functions.cleaning import name_key
from firmframe.functions.text import distinct_substrings
from firmframe.operators.frames import with_columns_once
from firmframe.operators.joins import hash_to_bitmask, salted_join
from firmframe.sources.workspace import materialize

_N_TRIGRAMS = 36**3

# Tolerance that prevents floating-point error from rounding up an integer-valued product.
_EPSILON = 1e-9


class _SignatureScheme(NamedTuple):
    """Number of trigrams per signature for pairs whose smaller set falls in this size range."""

    width: int
    smallest: int
    largest: int


def similar_company_names(results: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return all pairs of distinct names with a trigram similarity of at least ``threshold``."""
    names = results.select(name_key(results.naziv).alias("name")).distinct()
    names = materialize(names.select(monotonically_increasing_id().alias("id"), "name"))
    trigram_sets = materialize(_sort_trigrams_by_frequency(names))
    pairs = _join_pair_details(
        materialize(_candidates(trigram_sets, threshold)),
        trigram_sets.join(names, "id"),
    )
    a, b = pairs.of_a, pairs.of_b
    overlaps = with_columns_once(
        pairs, shared=F.size(array_intersect(a.grams, b.grams))
    )
    similarity = overlaps.shared / (F.size(a.grams) + F.size(b.grams) - overlaps.shared)
    return overlaps.filter(similarity >= threshold).select(
        least(a["name"], b["name"]).alias("name_a"),
        greatest(a["name"], b["name"]).alias("name_b"),
        similarity.alias("similarity"),
    )


def _join_pair_details(pairs: DataFrame, named_sets: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` structs with the name and trigrams for each ID in a pair."""
    details = named_sets.select("id", struct("name", "grams"))
    with_a = materialize(
        salted_join(pairs, details.toDF("a", "of_a"), "a", spread_by=["b"])
    )
    return salted_join(with_a, details.toDF("b", "of_b"), "b", spread_by=["a"])


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name's trigrams as ``grams``, integer-encoded and sorted by ascending frequency."""
    code = conv("gram", 36, 10).cast("long").alias("code")
    grams = names.select(
        "id", explode(distinct_substrings(names.name, 3)).alias("gram")
    ).select("id", code)
    # The trigram vocabulary size bounds both the broadcast table and each collected list.
    with_counts = grams.join(broadcast(grams.groupBy("code").count()), "code")
    sort_key = col("count") * _N_TRIGRAMS + col("code")
    return with_counts.groupBy("id").agg(
        sort_array(collect_list(sort_key)).alias("grams")
    )


def _candidates(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate ID pairs (``a``, ``b``) that share a signature and pass the bitmap filter."""
    size = F.size("grams")
    # Minimum overlap as a fraction of the smaller set; for the larger set, the fraction is the threshold.
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    # Tiny sets may share fewer than three trigrams, and long prefixes yield too many combinations of three.
    max_tiny_size = math.floor(2 / min_overlap_ratio + _EPSILON)
    schemes = [
        _SignatureScheme(1, 1, max_tiny_size),
        _SignatureScheme(3, max_tiny_size + 1, 32),
        _SignatureScheme(2, 33, 128),
        _SignatureScheme(1, 129, _N_TRIGRAMS),
    ]
    smaller_set_signatures = _generate_signatures(
        trigram_sets, schemes, overlap=size * min_overlap_ratio, smallest_partner=size
    )
    larger_set_signatures = _generate_signatures(
        trigram_sets,
        schemes,
        overlap=size * threshold,
        smallest_partner=size * threshold,
    )
    pairs = salted_join(
        larger_set_signatures.toDF("signature", "a", "size_a", "bits_a"),
        smaller_set_signatures.toDF("signature", "b", "size_b", "bits_b"),
        "signature",
        spread_by=["a"],
        rows_per_shard=500,
    )
    # The bitmaps' Hamming distance is a lower bound on the symmetric difference, which prunes most pairs.
    hamming_distance = bit_count(pairs.bits_a.bitwiseXOR(pairs.bits_b))
    return (
        pairs.filter(
            (pairs.size_a > pairs.size_b)
            | ((pairs.size_a == pairs.size_b) & (pairs.a > pairs.b))
        )
        .filter(
            hamming_distance
            <= (pairs.size_a + pairs.size_b) * (1 - min_overlap_ratio) + _EPSILON
        )
        .select("a", "b")
        .distinct()
    )


def _generate_signatures(
    trigram_sets: DataFrame,
    schemes: list[_SignatureScheme],
    overlap: Column,
    smallest_partner: Column,
) -> DataFrame:
    """Generate one row per set and combination of prefix trigrams.

    Each row holds the combination's hash and the set's ID, size and 64-bit trigram bitmap.
    """
    size, position = F.size("grams"), col("at")
    widths = (
        when((size >= min_size) & (smallest_partner <= max_size + _EPSILON), width)
        for width, min_size, max_size in schemes
    )
    bitmap = aggregate(
        "grams",
        lit(0).cast("long"),
        lambda acc, gram: acc.bitwiseXOR(hash_to_bitmask(gram)),
    )
    signatures = (
        trigram_sets.withColumn("bits", bitmap)
        .withColumn("width", explode(array_compact(array(*widths))))
        .withColumns({"at": lit(-1), "signature": xxhash64("width")})
    )
    # At most this many unshared trigrams can precede the n-th shared trigram.
    max_unshared = size - ceil(overlap - _EPSILON).cast("int")
    for n in range(max(scheme.width for scheme in schemes)):
        next_positions = when(
            col("width") > n, sequence(position + 1, max_unshared + n)
        ).otherwise(array(position))
        signatures = signatures.withColumn("at", explode(next_positions))
        signatures = signatures.withColumn(
            "signature", xxhash64("signature", get("grams", position))
        )
    return signatures.select("signature", "id", size, "bits")
