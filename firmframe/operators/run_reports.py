"""Lookup run reports: per-key outcomes and the reasons for missing or incorrect results."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from firmframe.operators import lookup
from firmframe.operators.frames import sum_where
from firmframe.operators.joins import salted_join
from firmframe.operators.keys import clean_keys, aggregate_key_requests, strip_keys
from firmframe.operators.ordered import GroupOrder
from firmframe.operators.pages import parse_pages
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.sources.workspace import materialize


def classify_line_outcomes(
    lines: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return each non-blank line with its lookup status and the pages used."""
    keys = clean_keys(lines)
    lookup_results = lookup.look_up(
        lookup.get_distinct_keys(keys), captures, rules=rules
    )
    outcome_columns = [
        "search_url",
        "search_page_id",
        "profile_url",
        "profile_page_id",
        "status",
        "blocked",
    ]
    return lookup.join_lookup_results(keys, lookup_results).select(
        *keys.columns, *outcome_columns
    )


def run_summary(
    lines: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return the line count and key counts by lookup outcome for each key file."""
    line_counts = (
        strip_keys(lines).groupBy("file_id", "pib").agg(count("*").alias("n_lines"))
    )
    lookup_results = lookup.look_up(
        lookup.get_distinct_keys(clean_keys(lines)), captures, rules=rules
    )
    status = col("status")
    count_lines_where = partial(sum_where, "n_lines")
    return (
        salted_join(
            line_counts, lookup_results, "pib", spread_by=["file_id"], how="left"
        )
        .groupBy("file_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_lines_where(status.isNotNull()).alias("n_keys"),
            count_lines_where(status == lookup.SAVED).alias("n_saved"),
            count_lines_where(status == lookup.NO_PROFILE).alias("n_no_profile"),
            count_lines_where(status == lookup.EXTRACT_FAILED).alias(
                "n_extract_failed"
            ),
            count_lines_where((status == lookup.SAVED) & col("blocked")).alias(
                "n_saved_blocked"
            ),
        )
    )


def running_saved(outcomes: DataFrame) -> DataFrame:
    """Add a sequence number and a running count of saved keys per file, in line order."""
    file_order = GroupOrder("file_id", ["line_id"])
    # Materialize first: slicing samples its input, which would run the lookup's final joins twice.
    sliced = file_order.slice(
        materialize(outcomes.select("line_id", "file_id", "pib", "status"))
    )
    return file_order.with_running_totals(
        sliced, seq=lit(1), saved_so_far=lookup.is_saved().cast("int")
    ).select("line_id", "file_id", "seq", "pib", "status", "saved_so_far")


def wrong_profile_matches(
    lines: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Find saved keys absent from their profile page text, e.g. ads, other companies or sign-up walls."""
    lookup_results = lookup.look_up(
        aggregate_key_requests(lines),
        captures,
        lambda pages: parse_pages(pages, "text"),
        rules,
    )
    columns = ["pib", "profile_url", "profile_page_id", "blocked", "n_lines"]
    contains_pib = col("text").contains(col("pib")).alias("shown")
    saved = materialize(
        lookup_results.filter(lookup.is_saved()).select(*columns, contains_pib)
    )
    keys_per_page = saved.groupBy("profile_url").agg(count("*").alias("n_keys_on_page"))
    mismatches = salted_join(
        saved.filter(~col("shown")), keys_per_page, "profile_url", spread_by=["pib"]
    )
    return mismatches.select(*columns, "n_keys_on_page")


def capture_gaps(
    lines: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Find URLs with missing, blocked or failed captures, and count the affected keys and lines."""

    def detect_gap(
        stage: str, url_col: str, blocked_col: str, loaded_col: str
    ) -> Column:
        reason = (
            when(isnull(loaded_col), "missing")
            .when(col(blocked_col), "blocked")
            .when(~col(loaded_col), "failed")
        )
        details = (
            lit(stage).alias("stage"),
            col(url_col).alias("url"),
            reason.alias("reason"),
        )
        return when(isnotnull(url_col) & reason.isNotNull(), struct(*details))

    first_gap = coalesce(
        detect_gap("search", "search_url", "search_blocked", "search_loaded"),
        detect_gap("profile", "profile_url", "blocked", "loaded"),
    )
    return (
        lookup.look_up(aggregate_key_requests(lines), captures, rules=rules)
        .select(first_gap.alias("gap"), "n_lines", "first_queued_at")
        .filter(isnotnull("gap"))
        .groupBy("gap.stage", "gap.url", "gap.reason")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_keys"),
            F.min("first_queued_at").alias("first_queued_at"),
        )
    )
