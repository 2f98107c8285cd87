"""Resolve a tax ID to a record through its search page and the first profile linked there.

Each distinct key is looked up once and each page parsed once, however many lines request them.
The profile is not validated against the key: an advert at the top of the results is followed
like any other link.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, lit, substr, when

from firmframe.functions.text import is_true, null_to_empty
from firmframe.operators.extraction import with_profile_fields, with_profile_urls
from firmframe.operators.joins import salted_join
from firmframe.operators.keys import with_search_url
from firmframe.operators.pages import (
    PageReader,
    get_latest_captures,
    is_blocked,
    is_usable,
    read_latest_captures,
)
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import PROFILE_FIELDS
from firmframe.sources.workspace import materialize

SAVED = "saved"
NO_PROFILE = "no_profile"
EXTRACT_FAILED = "extract_failed"


def is_saved() -> Column:
    return col("status") == SAVED


def join_search_pages(
    keys: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Left join each distinct key to the latest capture of its search page.

    Adds ``search_url``, ``search_page_id``, ``search_blocked``, ``search_loaded`` and ``profile_url``,
    the page's first profile link. The page columns are null if there is no capture.
    """

    def parse_search_pages(pages: DataFrame) -> DataFrame:
        parsed = with_profile_urls(_with_load_flags(pages, rules), rules)
        first_profile_url = get("profile_urls", 0).alias("profile_url")
        return parsed.select("url", "page_id", "blocked", "loaded", first_profile_url)

    search_keys = with_search_url(keys, rules)
    search_captures = captures.filter(col("url").startswith(rules.search_prefix))
    pages = read_latest_captures(
        search_captures,
        parse_search_pages,
        search_keys.select(col("search_url").alias("url")),
    )
    renames = {
        name: f"search_{name}" for name in ("url", "page_id", "blocked", "loaded")
    }
    return search_keys.join(pages.withColumnsRenamed(renames), "search_url", "left")


def join_profile_pages(
    links: DataFrame,
    captures: DataFrame,
    read: PageReader | None = None,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Left join each key to the latest capture of its ``profile_url``.

    Adds ``profile_page_id``, ``captured_at``, ``blocked``, ``loaded`` and the columns that ``read``
    extracts from ``html``. Many keys may resolve to one profile, so the join is salted.
    """
    links = materialize(links)
    profile_urls = links.select(links.profile_url.alias("url")).distinct()
    flagged = _with_load_flags(captures, rules).drop("final_url")
    pages = (
        read_latest_captures(flagged, read, profile_urls)
        if read
        else get_latest_captures(flagged.drop("html"), profile_urls)
    )
    pages = pages.withColumnsRenamed(
        {"url": "profile_url", "page_id": "profile_page_id"}
    )
    return salted_join(links, pages, "profile_url", spread_by=["pib"], how="left")


def classify_outcome(joined: DataFrame) -> DataFrame:
    """Add ``status``. A profile that loaded counts as saved, even if the page is blocked or empty."""
    status = (
        when(col("profile_url").isNull(), NO_PROFILE)
        .when(col("loaded"), SAVED)
        .otherwise(EXTRACT_FAILED)
    )
    return joined.withColumns({"status": status, "blocked": is_true(col("blocked"))})


def look_up(
    keys: DataFrame,
    captures: DataFrame,
    read: PageReader | None = None,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Join search and profile pages and classify the outcome. ``keys`` must be unique by ``pib``."""
    return (
        keys.transform(join_search_pages, captures, rules)
        .transform(join_profile_pages, captures, read, rules)
        .transform(classify_outcome)
    )


def look_up_fields(
    keys: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Run :func:`look_up` and extract the seven fields of each profile."""
    return look_up(keys, captures, partial(with_profile_fields, rules=rules), rules)


def get_distinct_keys(keys: DataFrame) -> DataFrame:
    return keys.select("pib").distinct()


def join_lookup_results(keys: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Join each key line to its lookup result. Lines with the same key must differ in another column."""
    return salted_join(keys, lookup_results, "pib", spread_by=keys.columns)


def to_result_record(enriched_keys: DataFrame, *id_cols: str) -> DataFrame:
    """Return saved rows in the column order of the result CSV, with '' for missing fields."""
    fields = (null_to_empty(col(name)).alias(name) for name in PROFILE_FIELDS)
    return enriched_keys.filter(is_saved()).select(*id_cols, "pib", *fields)


def get_skipped_keys(enriched_keys: DataFrame, *id_cols: str) -> DataFrame:
    """Return rows that were not saved, with their status and profile URL, if any."""
    return enriched_keys.filter(~is_saved()).select(
        *id_cols, "pib", "status", "profile_url"
    )


def enrich_keys(
    keys: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each key line with ``status``, ``profile_url`` and, if saved, the seven profile fields."""
    lookup_results = look_up_fields(get_distinct_keys(keys), captures, rules)
    return join_lookup_results(
        keys, lookup_results.select("pib", "status", "profile_url", *PROFILE_FIELDS)
    )


def get_search_captures(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return search page captures with the queried ``pib`` extracted from the URL."""
    search_captures = captures.filter(col("url").startswith(rules.search_prefix))
    return search_captures.withColumn(
        "pib", substr("url", lit(len(rules.search_prefix) + 1))
    )


def enrich_without_walls(
    keys: DataFrame, captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Build a record per distinct key from the latest usable captures, skipping blocked and failed ones.

    ``fell_back`` is true if either the search page or the profile has a newer, unusable capture.
    """
    usable_captures = captures.filter(is_usable(rules))
    records = materialize(
        look_up_fields(get_distinct_keys(keys), usable_captures, rules)
        .filter(is_saved())
        .drop("status", "blocked", "loaded", "search_blocked", "search_loaded")
    )
    latest_unusable = (
        captures.filter(~is_usable(rules)).groupBy("url").agg(F.max("page_id"))
    )
    joined = salted_join(
        records,
        latest_unusable.toDF("profile_url", "bad_profile_id"),
        "profile_url",
        ["pib"],
        "left",
    ).join(latest_unusable.toDF("search_url", "bad_search_id"), "search_url", "left")
    fell_back = (joined.bad_search_id > joined.search_page_id) | (
        joined.bad_profile_id > joined.profile_page_id
    )
    return joined.select(
        "pib",
        joined.profile_page_id.alias("page_id"),
        "captured_at",
        *PROFILE_FIELDS,
        is_true(fell_back).alias("fell_back"),
    )


def _with_load_flags(pages: DataFrame, rules: SiteRules) -> DataFrame:
    return pages.withColumns(
        {"blocked": is_blocked(rules), "loaded": isnotnull("html")}
    )
