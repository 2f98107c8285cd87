"""Extract, validate and normalize email addresses and phone numbers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from firmframe.functions.text import (
    DIGIT,
    SPACE,
    all_matches,
    first_match,
    first_where,
    is_full_match,
    contains_keyword,
)

COUNTRY_CODE = "382"

# Unicode-aware word boundary: word characters are letters and digits of any script, plus '_'. Java's
# lookbehind only steps by code point if the pattern contains one above U+FFFF, hence the literal letter.
_WORD_CHAR = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"
_WORD_BOUNDARY = (
    rf"(?:(?<!{_WORD_CHAR})(?={_WORD_CHAR})|(?<={_WORD_CHAR})(?!{_WORD_CHAR}))"
)

# Matches an email address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"

# Phone number formats in priority order: international, national, any nine digits.
_OPTIONAL_SEPARATOR = f"[{SPACE}-]?"
PHONE_PATTERNS = (
    rf"\+{COUNTRY_CODE}{_OPTIONAL_SEPARATOR}{DIGIT}{{2}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}",
    rf"0{DIGIT}{{2}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}",
    rf"{DIGIT}{{3}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}",
)


def email_candidates(text: Column) -> Column:
    """Extract all email addresses in order of appearance, including duplicates."""
    # Addresses never contain whitespace, so only run the expensive pattern on tokens with an '@'.
    tokens = all_matches(text, r"(?:[^@]*\s)?+(\S*+)", 1)
    # If no address matches at one position, none can start later in the same run of characters.
    # Consume the whole run to avoid quadratic time on long runs.
    email_or_skip_pattern = (
        f"{_WORD_BOUNDARY}(?:({EMAIL_PATTERN}){_WORD_BOUNDARY}|[A-Za-z0-9._%+-]++)"
    )
    return array_remove(
        all_matches(array_join(tokens, " "), email_or_skip_pattern, 1), ""
    )


def is_denied(email: Column, denied_words: Sequence[str]) -> Column:
    return reduce(
        lambda acc, word: acc | contains_keyword(email, word), denied_words, lit(False)
    )


def first_allowed_email(candidates: Column, denied_words: Sequence[str]) -> Column:
    return first_where(candidates, lambda email: ~is_denied(email, denied_words))


def phone_candidates(text: Column) -> Column:
    """Extract all phone numbers, including duplicates, ordered by format priority and then position."""
    return concat(*(all_matches(text, pattern) for pattern in PHONE_PATTERNS))


def best_phone(text: Column) -> Column:
    """Return the first match of the highest-priority format found in the text, without normalizing it."""
    return coalesce(*(first_match(text, pattern) for pattern in PHONE_PATTERNS))


def detect_phone_format(phone: Column) -> Column:
    """Return the 1-based index in ``PHONE_PATTERNS`` of the format of a :func:`best_phone` result."""
    return (
        when(phone.startswith("+"), 1)
        .when(phone.startswith("0"), 2)
        .when(phone.isNotNull(), 3)
    )


def strip_phone_separators(phone: Column) -> Column:
    return regexp_replace(phone, f"[{SPACE}-]", "")


def is_valid_phone(stripped_phone: Column) -> Column:
    """Return whether a number with separators removed is 8 to 15 digits with an optional leading '+'."""
    return is_full_match(stripped_phone, rf"\+?{DIGIT}{{8,15}}")


def uniform_email(email: Column) -> Column:
    """Trim and lowercase an email address; null if it has no '@'."""
    return when(email.contains("@"), lower(trim(email)))


def uniform_phone(phone: Column) -> Column:
    """Normalize a domestic number in any format to E.164; null for anything else."""
    digits = regexp_replace(phone, "[^0-9]", "")
    national_number = first_match(
        digits, rf"\A(?:(?:00)?{COUNTRY_CODE})?0?([1-9][0-9]{{7}})\z", 1
    )
    return concat(lit(f"+{COUNTRY_CODE}"), national_number)
