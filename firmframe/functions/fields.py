"""Extract a company's name, activity code, revenue, employee count and city from parsed page elements.

The rules take the first match without validating it: a year can be mistaken for an activity code, and
'Barska 5, Podgorica' for an address in Bar. The data quality checks exist to catch these false positives.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    length,
    lit,
    regexp_extract,
    transform,
    translate,
    upper,
    when,
)

from firmframe.functions.markup import Cue
from firmframe.functions.text import (
    DIGIT,
    SPACE,
    empty_to_null,
    first_match,
    first_where,
    contains_keyword,
    strip,
)
from firmframe.functions.urls import resolve_link
from firmframe.rules import SiteRules

_MIN_NAME_LENGTH = 4


def find_name_heading(headings: Column, rules: SiteRules) -> Column:
    """Return the first heading that qualifies as a company name, as a struct of level and stripped text."""
    stripped = transform(
        headings, lambda heading: heading.withField("text", strip(heading.text))
    )
    return first_where(
        stripped,
        lambda heading: (length(heading.text) >= _MIN_NAME_LENGTH)
        & ~contains_keyword(heading.text, rules.results_keyword),
    )


def labelled_activity_code(text: Column) -> Column:
    """Extract the first four-digit code that follows a 'KD' label."""
    return first_match(text, rf"[Kk\u212a][Dd][:{SPACE}]*+({DIGIT}{{4}})", 1)


def guessed_activity_code(text: Column) -> Column:
    """Extract the first four consecutive digits."""
    return first_match(text, f"{DIGIT}{{4}}")


def extract_labelled_pib(text: Column) -> Column:
    """Extract the first tax ID of exactly eight digits that follows a 'PIB' label."""
    return first_match(text, rf"PIB[:{SPACE}]*+([0-9]{{8}})(?![0-9])", 1)


def first_amount(text: Column) -> Column:
    """Extract the first locale-formatted number and normalize it, e.g. '1.234,56' to '1234.56'."""
    return empty_to_null(translate(regexp_extract(text, f"[{DIGIT}.,]+", 0), ",.", "."))


def first_head_count(text: Column) -> Column:
    """Extract the first sequence of digits; null if it is longer than five digits."""
    return first_match(text, rf"\A[^{DIGIT}]*+({DIGIT}{{1,5}}+)(?!{DIGIT})", 1)


def build_block_cues(rules: SiteRules) -> list[Cue]:
    """Build the revenue and employee count match criteria used to select among nested blocks."""
    return [
        (rules.revenue_keyword, r"[\d,]|\.(?![\d.,])", r"[\d,]"),
        (rules.employees_keyword, r"\d", r"\d{1,5}+(?!\d)"),
    ]


def block_revenue(block: Column, rules: SiteRules) -> Column:
    return when(
        contains_keyword(block.text, rules.revenue_keyword), first_amount(block.bold)
    )


def block_employees(block: Column, rules: SiteRules) -> Column:
    return when(
        contains_keyword(block.text, rules.employees_keyword),
        first_head_count(block.bold),
    )


def block_city(block: Column, rules: SiteRules) -> Column:
    """Return the first city in ``rules.cities`` that occurs anywhere in an address block."""
    cities = lit(list(rules.cities)).cast("array<string>")
    # Wrap the text in a single-element array so it is uppercased once instead of once per city.
    city_matches = transform(
        array(upper(block.text)),
        lambda address: first_where(cities, lambda city: address.contains(city)),
    )
    return when(contains_keyword(block.text, rules.address_keyword), city_matches[0])


def first_block_value(
    blocks: Column, extractor: Callable[[Column, SiteRules], Column], rules: SiteRules
) -> Column:
    """Apply ``extractor`` to each block and return the first non-null value."""
    values = transform(blocks, lambda block: extractor(block, rules))
    return first_where(values, lambda value: value.isNotNull())


def resolve_profile_urls(hrefs: Column, base_url: Column, rules: SiteRules) -> Column:
    """Return the absolute URLs of all profile links, in document order."""
    links = F.filter(hrefs, lambda href: href.contains(rules.profile_marker))
    return transform(transform(links, strip), lambda href: resolve_link(base_url, href))
