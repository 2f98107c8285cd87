"""Shared helper expressions for string and array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
)

# Unicode whitespace plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same whitespace set and the Unicode decimal digits, for use inside a regex character class.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
DIGIT = r"\p{Nd}"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches; anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the given capture group of the first match, or null."""
    return empty_to_null(regexp_extract(text, pattern, group))


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the given capture group of every non-overlapping match, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def contains_keyword(text: Column, keyword: str) -> Column:
    """Return whether the lowercased text contains the keyword."""
    return lower(text).contains(keyword)


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies the predicate, or null."""
    return get(F.filter(items, predicate), 0)


def distinct_substrings(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of the given length, in a single pass over the text."""
    return array_distinct(all_matches(text, f"(?s)(?=(.{{{length}}})).", 1))
