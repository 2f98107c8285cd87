"""Monitor the site and collected data for extraction drift, profile changes, boilerplate and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from firmframe.functions.times import utc_day, utc_month
from firmframe.operators.cleaning import clean_results
from firmframe.operators.extraction import (
    explode_contacts,
    with_contact_lists,
    with_profile_fields,
)
from firmframe.operators.ordered import GroupOrder
from firmframe.operators.pages import read_latest_captures, filter_usable_profiles
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import PROFILE_FIELDS
from firmframe.sources.workspace import materialize

# Sketches retain 2 ** 15 hashes: counts are exact below that cardinality and within about 0.6% above it.
_SKETCH_LG_NOM_ENTRIES = 15


def extract_profile_records(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract fields from every usable profile capture, including duplicates. Supports streaming input."""
    pages = filter_usable_profiles(captures, rules).select(
        "url", "page_id", "captured_at", "html"
    )
    return with_profile_fields(pages, rules)


def extraction_drift(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES, baseline_days: int = 7
) -> DataFrame:
    """Compute each field's daily fill rate and alert when it falls below half the trailing baseline."""
    filled_flags = (isnotnull(name).alias(name) for name in PROFILE_FIELDS)
    daily = (
        extract_profile_records(captures, rules)
        .select("page_id", utc_day(col("captured_at")).alias("day"), *filled_flags)
        .distinct()
        .groupBy("day")
        .agg(
            count("*").alias("n_pages"),
            *(count_if(name).alias(name) for name in PROFILE_FIELDS),
        )
        .unpivot(["day", "n_pages"], list(PROFILE_FIELDS), "field", "n_filled")
    )
    # Each window partition holds only one row per day.
    baseline_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_filled, baseline_pages = (
        F.sum(name).over(baseline_window) for name in ("n_filled", "n_pages")
    )

    def multiply_exact(a: Column, b: Column) -> Column:
        return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")

    # Compare integer products so rounding cannot trigger an alert at exactly half the baseline.
    alert = multiply_exact(2 * daily.n_filled, baseline_pages) < multiply_exact(
        baseline_filled, daily.n_pages
    )
    return daily.select(
        "day",
        "field",
        "n_pages",
        "n_filled",
        (daily.n_filled / daily.n_pages).alias("fill_rate"),
        (baseline_filled / baseline_pages).alias("baseline"),
        coalesce(alert, lit(False)).alias("alert"),
    )


def profile_changes(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per field that differs from the previous usable capture of the same profile."""
    capture_order = GroupOrder("url", ["captured_at", "page_id"])
    # Materialize first: slicing samples its input, which would otherwise parse every page twice.
    sliced = capture_order.slice(
        materialize(extract_profile_records(captures, rules).distinct())
    )
    previous = col("previous")
    pairs = capture_order.with_previous(
        sliced, "previous", struct("page_id", *PROFILE_FIELDS)
    )
    field_comparisons = (
        struct(
            lit(name).alias("field"),
            previous[name].alias("old"),
            col(name).alias("new"),
        )
        for name in PROFILE_FIELDS
    )
    return (
        pairs.filter(previous.isNotNull())
        .select("*", inline(array(*field_comparisons)))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "page_id",
            "field",
            "url",
            "captured_at",
            previous.page_id.alias("previous_page_id"),
            col("old").alias("old_value"),
            col("new").alias("new_value"),
        )
    )


def frequent_page_contacts(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES, min_percent: float = 1
) -> DataFrame:
    """Find contacts that appear in the latest captures of at least ``min_percent`` of all URLs.

    Partial aggregation reduces a contact to one row per task before the shuffle, so exact counts are cheap.
    """

    def parse_contacts(pages: DataFrame) -> DataFrame:
        return with_contact_lists(pages.select("url", "page_id", "html"))

    n_urls = captures.agg(count_distinct("url")).scalar()
    return (
        explode_contacts(read_latest_captures(captures, parse_contacts), rules)
        .groupBy("kind", "contact")
        .agg(count("*").alias("approx_urls"), bool_or("denied").alias("denied"))
        .filter(col("approx_urls") * 100 >= n_urls * min_percent)
    )


def estimate_distinct_coverage(results: DataFrame) -> DataFrame:
    """Estimate the distinct companies and contacts saved per month, and distinct companies to date.

    Theta sketches are mergeable, so the running total needs no second pass, and their estimates are
    unaffected by row order or duplicates.
    """
    estimate_names = {
        "pib": "approx_pibs",
        "email": "approx_emails",
        "telefon": "approx_phones",
    }
    monthly = (
        clean_results(results)
        .groupBy(utc_month(col("saved_at")).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(column, _SKETCH_LG_NOM_ENTRIES).alias(column)
                for column in estimate_names
            ),
        )
    )
    # The unpartitioned window holds only one row per month.
    cumulative_sketch = theta_union_agg("pib", _SKETCH_LG_NOM_ENTRIES).over(
        Window.orderBy("month")
    )
    return monthly.select(
        "month",
        "n_rows",
        *(
            theta_sketch_estimate(column).alias(name)
            for column, name in estimate_names.items()
        ),
        theta_sketch_estimate(cumulative_sketch).alias("approx_pibs_to_date"),
    )
