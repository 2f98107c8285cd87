"""Parse and summarize lookup keys: the tax IDs that users request, one per line of a key file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from firmframe.functions.cleaning import is_valid_pib, repair_pib
from firmframe.functions.text import strip
from firmframe.operators.frames import sum_where
from firmframe.operators.ordered import GroupOrder
from firmframe.rules import DEFAULT_RULES, SiteRules


def strip_keys(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with ``pib``, the whitespace-trimmed line; blank lines become ''."""
    return lines.withColumn("pib", strip(col("value"))).drop("value")


def clean_keys(lines: DataFrame) -> DataFrame:
    """Return non-blank lines as keys, without deduplicating, validating or padding them."""
    return strip_keys(lines).filter(col("pib") != "")


def with_search_url(keys: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Add the search page URL for each key. The key is not URL-encoded."""
    return keys.withColumn("search_url", concat(lit(rules.search_prefix), "pib"))


def aggregate_key_requests(lines: DataFrame) -> DataFrame:
    """Return one row per distinct key, with its line count and the time it was first queued."""
    return (
        clean_keys(lines)
        .groupBy("pib")
        .agg(count("*").alias("n_lines"), F.min("queued_at").alias("first_queued_at"))
    )


def number_keys(
    keys: DataFrame, file_col: str = "file_id", order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Add ``seq``, a 1-based row number per file in line order. Scales to files of any size."""
    file_order = GroupOrder(file_col, order_by)
    numbered = file_order.with_running_totals(file_order.slice(keys), seq=lit(1))
    return numbered.select(*keys.columns, "seq")


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decode each upload as UTF-8 into ``text``, setting ``reason`` on failure."""
    text = try_validate_utf8(uploads.content.cast("string"))
    reason = when(uploads.content.isNull(), "content_lost").when(
        text.isNull(), "not_utf8"
    )
    return uploads.withColumns({"text": text, "reason": reason})


def get_rejected_uploads(decoded: DataFrame) -> DataFrame:
    """Return uploads that could not be decoded, with their raw content and rejection reason."""
    return decoded.dropna(subset="reason").select(
        "upload_id", "file_name", "reason", "content"
    )


def extract_upload_keys(decoded: DataFrame) -> DataFrame:
    """Extract keys from decoded uploads, numbered from 1 in line order, with each upload's key count."""
    keys = array_remove(transform(split("text", r"[\r\n]"), strip), "")
    return (
        decoded.select("upload_id", keys.alias("keys"))
        .withColumn("n_keys", size("keys").cast("long"))
        .select("upload_id", "n_keys", posexplode_outer("keys").alias("pos", "pib"))
        .filter(col("pib").isNotNull())
        .select(
            "upload_id", (col("pos") + 1).cast("long").alias("seq"), "pib", "n_keys"
        )
    )


def keys_to_uploads(keys: DataFrame) -> DataFrame:
    """Serialize each upload's keys in ``seq`` order as key file ``content``, no larger than the upload."""
    lines = array_append(sort_array(collect_list(struct("seq", "pib"))).pib, "")
    return keys.groupBy("upload_id").agg(
        array_join(lines, "\n").cast("binary").alias("content")
    )


def key_list_quality(lines: DataFrame) -> DataFrame:
    """Count blank, distinct, malformed, repairable and previously requested keys per key file."""
    per_key = (
        strip_keys(lines)
        .groupBy("file_id", "pib")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line"))
    )
    pib = col("pib")
    is_malformed = (pib != "") & ~is_valid_pib(pib)
    count_lines_where = partial(sum_where, "n_lines")
    per_file = per_key.groupBy("file_id").agg(
        count_lines_where(pib == "").alias("n_blank"),
        count_lines_where(pib != "").alias("n_keys"),
        count_if(pib != "").alias("n_distinct"),
        count_lines_where(is_malformed).alias("n_malformed"),
        count_lines_where(is_malformed & is_valid_pib(repair_pib(pib))).alias(
            "n_repairable"
        ),
    )
    # Count the keys first seen in each file to avoid a skewed join on the key.
    new_key_counts = (
        per_key.filter(pib != "")
        .groupBy("pib")
        .agg(min_by("file_id", "first_line").alias("file_id"))
        .groupBy("file_id")
        .agg(count("*").alias("n_new"))
    )
    return (
        per_file.join(new_key_counts, "file_id", "left")
        .withColumn("n_seen_before", col("n_distinct") - coalesce("n_new", lit(0)))
        .drop("n_new")
    )
