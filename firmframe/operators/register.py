"""Build a company register from profile pages, keyed by the tax ID extracted from each page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from firmframe.functions.fields import extract_labelled_pib
from firmframe.functions.text import is_true
from firmframe.operators.extraction import PROFILE_PARTS, profile_columns
from firmframe.operators.frames import get_latest_per_key
from firmframe.operators.pages import parse_pages, filter_usable_profiles
from firmframe.rules import DEFAULT_RULES, SiteRules


def extract_profiles_with_pib(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract ``pib`` (null if absent) and the seven profile fields from each usable profile capture."""
    pages = filter_usable_profiles(captures, rules).select(
        "page_id", "url", "captured_at", "html"
    )
    parsed = parse_pages(pages, *PROFILE_PARTS, rules=rules)
    return parsed.withColumns(
        {"pib": extract_labelled_pib(parsed.text), **profile_columns(rules)}
    ).drop(*PROFILE_PARTS)


def get_pages_without_pib(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter(profiles.pib.isNull())
        .select("page_id", "url", "captured_at")
        .distinct()
    )


def build_register(profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest profile per tax ID across all URLs, flagged ``requested`` if it is in ``keys``."""
    latest = get_latest_per_key(
        profiles.dropna(subset="pib"), "pib", ["captured_at", "page_id"]
    )
    requested = keys.select("pib", lit(True).alias("requested")).distinct()
    return latest.join(requested, "pib", "left").withColumn(
        "requested", is_true(col("requested"))
    )
