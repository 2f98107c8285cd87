"""Graph analysis of links and redirects between company profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_remove, col, count, explode, lit

from firmframe.functions.text import is_true
from firmframe.operators import graph
from firmframe.operators.extraction import with_profile_urls
from firmframe.operators.frames import get_latest_per_key
from firmframe.operators.joins import salted_join
from firmframe.operators.lookup import get_distinct_keys, join_search_pages
from firmframe.operators.pages import (
    is_usable,
    read_latest_captures,
    filter_usable_profiles,
)
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.sources.workspace import materialize


def profile_links(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Count links per source and target profile, and flag whether the target was also captured."""
    profiles = materialize(_extract_link_targets(captures, rules))
    link_counts = (
        profiles.select(
            profiles.url.alias("source_url"), explode("targets").alias("target_url")
        )
        .groupBy("source_url", "target_url")
        .agg(count("*").alias("n_links"))
    )
    captured_urls = profiles.select(
        profiles.url.alias("target_url"), lit(True).alias("found")
    )
    return salted_join(
        link_counts, captured_urls, "target_url", ["source_url"], "left"
    ).select(*link_counts.columns, is_true(col("found")).alias("target_captured"))


def profile_link_rank(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the PageRank of every profile with an incoming or outgoing link."""
    return graph.compute_page_rank(
        _build_link_edges(captures, rules)
    ).withColumnRenamed("node", "url")


def related_profile_reach(
    keys: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return every profile reachable from the keys' profiles, with its minimum hop count."""
    search_results = join_search_pages(get_distinct_keys(keys), captures, rules)
    start_nodes = search_results.select(
        search_results.profile_url.alias("node")
    ).dropna()
    reachable = graph.compute_shortest_hops(
        start_nodes, _build_link_edges(captures, rules)
    ).withColumnRenamed("node", "url")
    captured_urls = (
        captures.filter(is_usable(rules))
        .select("url", lit(True).alias("found"))
        .distinct()
    )
    return reachable.join(captured_urls, "url", "left").select(
        "url", "hops", is_true(col("found")).alias("captured")
    )


def resolve_moved_profiles(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each redirected profile to its final URL and hop count, or flag a redirect loop."""
    url, final_url = col("url"), col("final_url")
    unblocked_profiles = captures.select("url", "page_id", "final_url").filter(
        url.contains(rules.profile_marker) & ~final_url.contains(rules.wall_marker)
    )
    redirects = get_latest_per_key(unblocked_profiles, "url", ["page_id"]).filter(
        url != final_url
    )
    resolved = graph.resolve_pointer_chains(
        redirects.select(url.alias("node"), final_url.alias("target"))
    )
    return resolved.select(
        resolved.node.alias("url"),
        resolved.target.alias("target_url"),
        resolved.hops.cast("int"),
        "looped",
    )


def _extract_link_targets(captures: DataFrame, rules: SiteRules) -> DataFrame:
    """Extract link ``targets`` from each profile's latest usable capture, excluding self-links."""

    def parse_targets(pages: DataFrame) -> DataFrame:
        targets = array_remove("profile_urls", col("url")).alias("targets")
        return with_profile_urls(pages, rules).select("url", "page_id", targets)

    return read_latest_captures(filter_usable_profiles(captures, rules), parse_targets)


def _build_link_edges(captures: DataFrame, rules: SiteRules) -> DataFrame:
    return _extract_link_targets(captures, rules).select(
        col("url").alias("source"), explode(array_distinct("targets")).alias("target")
    )
