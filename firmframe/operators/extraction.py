"""Extract company fields from captured pages.

Captures with the same ``page_id`` are duplicates. They are deduplicated after extraction, so only the
extracted values are shuffled, not the HTML.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from firmframe.functions import contacts, fields
from firmframe.functions.text import null_to_empty
from firmframe.operators.frames import with_columns_once
from firmframe.operators.pages import all_blocks, landing_url, parse_pages
from firmframe.rules import DEFAULT_RULES, SiteRules

PROFILE_PARTS = ("text", "headings", "blocks")


@cache
def profile_columns(rules: SiteRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return expressions that extract the seven company fields from ``PROFILE_PARTS``, null if not found."""
    text = col("text")
    activity_code = coalesce(
        fields.labelled_activity_code(text), fields.guessed_activity_code(text)
    )
    return {**_contact_columns(rules), "kd": activity_code, **_block_columns(rules)}


def with_profile_fields(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Replace ``html`` with the seven company fields. Supports streaming DataFrames."""
    parsed = parse_pages(pages, *PROFILE_PARTS, rules=rules)
    return parsed.withColumns(profile_columns(rules)).drop(*PROFILE_PARTS)


def with_profile_urls(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Replace ``html`` with ``profile_urls``, the page's resolved profile links in order."""
    return (
        parse_pages(pages, "hrefs")
        .withColumn("profile_urls", _profile_urls_column(rules))
        .drop("hrefs")
    )


def with_contact_lists(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``contacts``, a map of contact kind to distinct candidates in preference order."""
    text = null_to_empty(col("text"))
    candidates_by_kind = create_map(
        lit("email"),
        array_distinct(contacts.email_candidates(text)),
        lit("phone"),
        array_distinct(contacts.phone_candidates(text)),
    )
    return with_columns_once(
        parse_pages(pages, "text"), contacts=candidates_by_kind
    ).drop("text")


def explode_contacts(
    contact_lists: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Explode ``contacts`` into one row per page and contact."""
    by_kind = contact_lists.select(
        "page_id", explode("contacts").alias("kind", "found")
    )
    exploded = by_kind.select(
        "page_id", "kind", posexplode("found").alias("pos", "contact")
    )
    is_denied = (exploded.kind == "email") & contacts.is_denied(
        exploded.contact, rules.denied_email_words
    )
    return exploded.select(
        "page_id",
        "kind",
        "contact",
        (exploded.pos + 1).alias("preference"),
        is_denied.alias("denied"),
    )


def extract_profiles(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the seven company fields from each capture, flagging null HTML as ``failed``."""
    pages = captures.select("page_id", "url", isnull("html").alias("failed"), "html")
    return with_profile_fields(pages, rules).distinct()


def extract_name_and_contacts(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the name, email and phone from each row without relying on the directory site's layout."""
    parsed = parse_pages(pages.select("page_id", "url", "html"), "text", "headings")
    return parsed.withColumns(_contact_columns(rules)).drop("text", "headings")


def extract_page_text(captures: DataFrame) -> DataFrame:
    """Extract each capture's text, decoding entities and concatenating text nodes without a separator."""
    return _parse_page_part(captures, "text").dropDuplicates(["page_id"])


def first_profile_link(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract each capture's first profile URL and count its distinct profile URLs."""
    page_links = with_profile_urls(
        captures.select("page_id", "url", "final_url", "html"), rules
    )
    n_targets = coalesce(array_size(array_distinct("profile_urls")), lit(0))
    return page_links.select(
        "page_id",
        get("profile_urls", 0).alias("profile_url"),
        n_targets.cast("long").alias("n_targets"),
    ).distinct()


def extract_faq_blocks(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per FAQ block with its position, text and bold value."""
    return all_blocks(captures, rules).dropDuplicates(["page_id", "pos"])


def extract_revenue(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Extract revenue from every matching block, not just the first on each page."""
    return _extract_block_values(
        captures, "prihod", fields.block_revenue(struct("text", "bold"), rules), rules
    )


def extract_employees(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the employee count from every matching block, not just the first on each page."""
    employee_count = fields.block_employees(struct("text", "bold"), rules)
    return _extract_block_values(captures, "broj_zaposlenih", employee_count, rules)


def extract_first_faq_values(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract revenue, employee count and city per capture, each from the first block that contains it."""
    faq_values = _parse_page_part(captures, "blocks", rules).withColumns(
        _block_columns(rules)
    )
    return faq_values.drop("blocks").distinct()


def extract_name(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Extract the company name and its heading level from each capture."""
    heading = fields.find_name_heading(col("headings"), rules).alias("heading")
    name_headings = _parse_page_part(captures, "headings", rules).select(
        "page_id", heading
    )
    return name_headings.select(
        "page_id", col("heading.text").alias("naziv"), "heading.level"
    ).distinct()


def extract_email(captures: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Extract each capture's first allowed email address and count its denylisted candidates."""
    denylist = rules.denied_email_words
    pages = _parse_page_part(captures, "text").withColumn(
        "found", contacts.email_candidates(null_to_empty(col("text")))
    )
    denied_emails = F.filter(
        pages.found, lambda email: contacts.is_denied(email, denylist)
    )
    return pages.select(
        "page_id",
        contacts.first_allowed_email(pages.found, denylist).alias("email"),
        size(denied_emails).cast("long").alias("n_denied"),
    ).distinct()


def extract_phone(captures: DataFrame) -> DataFrame:
    """Extract each capture's phone number and its format (1 = international, 2 = national, 3 = other)."""
    phone = contacts.best_phone(col("text")).alias("telefon")
    phones = _parse_page_part(captures, "text").select("page_id", phone).distinct()
    return phones.withColumn("form", contacts.detect_phone_format(phones.telefon))


def extract_activity_code(captures: DataFrame) -> DataFrame:
    """Extract each capture's activity code and its source: an explicit label or the fallback heuristic."""
    text = col("text")
    labelled_code = col("labelled")
    source = when(labelled_code.isNotNull(), "label").when(
        col("kd").isNotNull(), "fallback"
    )
    return (
        _parse_page_part(captures, "text")
        .withColumn("labelled", fields.labelled_activity_code(text))
        .withColumn("kd", coalesce(labelled_code, fields.guessed_activity_code(text)))
        .select("page_id", "kd", source.alias("source"))
        .distinct()
    )


def contact_candidates(
    captures: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Extract all distinct emails and phone numbers from each capture, ranked by preference."""
    contact_lists = with_contact_lists(captures.select("page_id", "html"))
    return explode_contacts(contact_lists, rules).distinct()


def _parse_page_part(
    captures: DataFrame, part: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    return parse_pages(captures.select("page_id", "html"), part, rules=rules)


def _extract_block_values(
    captures: DataFrame, name: str, value: Column, rules: SiteRules
) -> DataFrame:
    block_values = all_blocks(captures, rules).select(
        "page_id", "pos", value.alias(name)
    )
    return block_values.dropna(subset=name).distinct()


@cache
def _profile_urls_column(rules: SiteRules) -> Column:
    return fields.resolve_profile_urls(col("hrefs"), landing_url(), rules)


@cache
def _contact_columns(rules: SiteRules) -> dict[str, Column]:
    emails = contacts.email_candidates(col("text"))
    return {
        "naziv": fields.find_name_heading(col("headings"), rules).text,
        "email": contacts.first_allowed_email(emails, rules.denied_email_words),
        "telefon": contacts.best_phone(col("text")),
    }


@cache
def _block_columns(rules: SiteRules) -> dict[str, Column]:
    blocks = col("blocks")
    return {
        "prihod": fields.first_block_value(blocks, fields.block_revenue, rules),
        "broj_zaposlenih": fields.first_block_value(
            blocks, fields.block_employees, rules
        ),
        "grad": fields.first_block_value(blocks, fields.block_city, rules),
    }
