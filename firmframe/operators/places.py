"""Match address blocks against a city lookup table of any size."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    lit,
    right,
    size,
    struct,
    upper,
)

from firmframe.functions.text import contains_keyword, distinct_substrings
from firmframe.operators.frames import with_columns_once
from firmframe.operators.joins import prefilter, salted_join
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.sources.workspace import materialize

# Length of the city name suffix used as the join key to find candidate blocks.
_SUFFIX_LENGTH = 6


def match_city(
    blocks: DataFrame,
    cities: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    max_listed: int = 500,
) -> DataFrame:
    """Return the matching city with the lowest priority value and the match count per address block.

    A city matches if its name is a substring of the upper-cased text. Up to ``max_listed`` cities are
    inlined and scanned linearly; a larger table is joined instead, with the same result.
    """
    addresses = with_columns_once(
        blocks.filter(contains_keyword(blocks.text, rules.address_keyword)),
        address=upper("text"),
    ).select("page_id", "pos", "address")
    city_rows = cities.take(max_listed + 1)
    if len(city_rows) <= max_listed:
        matches = _match_by_linear_scan(addresses, city_rows)
    else:
        matches = _match_by_suffix_join(materialize(addresses), cities)
    return matches.select(
        "page_id", "pos", "best.city", "best.priority", matches.n_fits.cast("long")
    )


def _match_by_linear_scan(addresses: DataFrame, city_rows: list[Row]) -> DataFrame:
    candidates = arrays_zip(
        lit([row.priority for row in city_rows])
        .cast("array<bigint>")
        .alias("priority"),
        lit([row.city for row in city_rows]).cast("array<string>").alias("city"),
    )
    matches = F.filter(
        candidates, lambda candidate: addresses.address.contains(candidate.city)
    )
    return addresses.withColumn("fitting", matches).withColumns(
        {"best": array_min("fitting"), "n_fits": size("fitting")}
    )


def _match_by_suffix_join(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    city_suffixes = cities.withColumn("ending", right("city", lit(_SUFFIX_LENGTH)))
    substrings = concat(
        array(lit("")),
        *(
            distinct_substrings(addresses.address, n)
            for n in range(1, _SUFFIX_LENGTH + 1)
        )
    )
    probes = prefilter(
        addresses.withColumn("ending", explode(substrings)), city_suffixes, "ending"
    )
    matches = (
        salted_join(probes, city_suffixes, "ending", spread_by=["page_id", "pos"])
        .filter(col("address").contains(col("city")))
        .groupBy("page_id", "pos")
        .agg(
            F.min(struct("priority", "city")).alias("best"), count("*").alias("n_fits")
        )
    )
    return addresses.join(matches, ["page_id", "pos"], "left").fillna(0, "n_fits")
