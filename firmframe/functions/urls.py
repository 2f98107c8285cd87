"""Resolve links against their page's URL, following RFC 3986 section 5.

URLs are never escaped, unescaped or rejected, because captures are keyed by the raw URL.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"

# Capture groups: scheme, authority, path, and query plus fragment, each including its delimiter.
_URL_PATTERN = rf"(?s)\A({_SCHEME})?+(//[^/?#]*+)?+([^?#]*+)(.*)"


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)]


def _remove_dot_segments(path: Column) -> Column:
    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, r"(?:\A|/)[^/]*+\z", ""))
            .otherwise(concat(acc, segment))
        )

    without_leading_dots = regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    normalized_path = regexp_replace(without_leading_dots, r"/\.\.?\z", "$0/")
    return aggregate(split(normalized_path, "(?=/)"), lit(""), merge_segment)


def resolve_link(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base``; return ``href`` unchanged if ``base`` is a relative URL."""
    base_scheme, base_authority, base_path, base_suffix = _split_url(base)
    scheme, authority, path, suffix = _split_url(href)
    base_origin = regexp_extract(base, rf"\A{_SCHEME}(?://[^/?#]*+)?+", 0)

    has_origin = (scheme != "") | (authority != "")
    origin = (
        when(scheme != "", concat(scheme, authority))
        .when(authority != "", concat(base_scheme, authority))
        .otherwise(base_origin)
    )
    base_dir = when((base_authority != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    full_path = when(has_origin | path.startswith("/"), path).otherwise(
        concat(base_dir, path)
    )
    base_query = when(suffix.startswith("?"), "").otherwise(
        substring_index(base_suffix, "#", 1)
    )

    # Fast path: nearly all links are root-relative and need no path normalization.
    is_simple_path = (
        href.startswith("/") & ~href.startswith("//") & ~href.contains("/.")
    )
    return (
        when(~base.rlike(rf"\A{_SCHEME}"), href)
        .when(is_simple_path, concat(base_origin, href))
        .when(
            ~has_origin & (path == ""),
            concat(base_origin, base_path, base_query, suffix),
        )
        .otherwise(concat(origin, _remove_dot_segments(full_path), suffix))
    )
