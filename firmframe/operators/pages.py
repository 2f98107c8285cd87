"""Filter, deduplicate and parse captured pages."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmframe.functions import markup
from firmframe.functions.fields import build_block_cues
from firmframe.operators.frames import get_latest_per_key, build_id_range_predicates
from firmframe.operators.joins import estimate_bitmap_count, prefilter
from firmframe.rules import DEFAULT_RULES, SiteRules

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)

PageReader = Callable[[DataFrame], DataFrame]


def landing_url() -> Column:
    """Return the final URL after redirects, falling back to the requested URL."""
    return coalesce("final_url", "url")


def is_blocked(rules: SiteRules = DEFAULT_RULES) -> Column:
    return landing_url().contains(rules.wall_marker)


def is_usable(rules: SiteRules = DEFAULT_RULES) -> Column:
    return ~is_blocked(rules) & col("html").isNotNull()


def flag_blocked(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Flag whether each capture was blocked by the sign-up wall and whether it is usable for extraction."""
    return captures.select(
        "page_id",
        "url",
        landing_url().alias("final_url"),
        is_blocked(rules).alias("blocked"),
        is_usable(rules).alias("usable"),
    ).distinct()


def filter_usable_profiles(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return captures of profile URLs that loaded successfully and were not blocked."""
    return captures.where(col("url").contains(rules.profile_marker) & is_usable(rules))


def parse_pages(
    pages: DataFrame, *parts: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Replace ``html`` with a parsed column for each requested part. Null HTML yields null parts.

    Supported parts are ``text``, ``hrefs``, ``snippets``, ``headings`` and ``blocks``; the last two
    include only elements that can determine a field value. Parsing requires no shuffle. Apply filters
    first, because Spark cannot push predicates down through this step.
    """
    css_classes = {"block_class": rules.block_class, "value_class": rules.value_class}
    parse_blocks = partial(
        markup.deciding_blocks, **css_classes, cues=build_block_cues(rules)
    )
    parse_headings = partial(markup.headings, barred_word=rules.results_keyword)
    part_specs = {
        "text": (markup.whole_text, "string"),
        "headings": (parse_headings, "array<struct<level: int, text: string>>"),
        "hrefs": (markup.hrefs, "array<string>"),
        "blocks": (parse_blocks, "array<struct<text: string, bold: string>>"),
        "snippets": (
            markup.snippets,
            "array<struct<selector: string, lead: string, text: string>>",
        ),
    }
    parts_schema = StructType.fromDDL(
        ", ".join(f"{part} {part_specs[part][1]}" for part in parts)
    )
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    parsers = {part: part_specs[part][0] for part in parts}
    parse_batches = partial(
        markup.split_batches, parsers, to_arrow_schema(parts_schema)
    )
    return pages.mapInArrow(
        parse_batches, StructType([*passthrough_fields, *parts_schema])
    )


def all_blocks(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return ``page_id``, ``pos``, ``text`` and ``bold`` for every question-and-answer block."""
    schema = StructType.fromDDL("page_id bigint, pos int, text string, bold string")
    parse_batches = partial(
        markup.block_batches,
        rules.block_class,
        rules.value_class,
        to_arrow_schema(schema),
    )
    return captures.select("page_id", "html").mapInArrow(parse_batches, schema)


def get_latest_captures(
    captures: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Return the capture with the highest ``page_id`` per URL, optionally limited to ``urls`` (must be unique)."""
    latest = get_latest_per_key(captures, "url", ["page_id"])
    return latest if urls is None else latest.join(urls, "url", "left_semi")


def read_latest_captures(
    captures: DataFrame, reader: PageReader, urls: DataFrame | None = None
) -> DataFrame:
    """Parse the latest captures with ``reader``, which must be row-wise and keep ``url`` and ``page_id``.

    HTML is never shuffled or sorted. The latest IDs are computed from URLs and IDs alone, then used to
    prefilter the scan with one bounded bitmap per ID range. The few false positives are parsed and
    dropped afterwards; their rate increases beyond 100 million IDs.
    """
    latest_ids = captures.groupBy("url").agg(F.max("page_id").alias("page_id"))
    if urls is not None:
        latest_ids = latest_ids.join(urls, "url", "left_semi")
    predicates = build_id_range_predicates(
        captures,
        "page_id",
        estimate_bitmap_count(captures.select("url") if urls is None else urls),
    )
    prefiltered = (
        prefilter(captures.where(in_range), latest_ids.where(in_range), "page_id")
        for in_range in predicates
    )
    return get_latest_captures(reader(reduce(DataFrame.union, prefiltered)), urls)
