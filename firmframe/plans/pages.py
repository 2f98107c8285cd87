"""Queries that extract text, links and company fields from page captures and track their changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from firmframe.jobs import loading
from firmframe.operators import extraction, links, monitoring, pages, places
from firmframe.operators.frames import split_by_range
from firmframe.rules import DEFAULT_RULES
from firmframe.sources import tables
from firmframe.sources.workspace import new_folder_path


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all captures with their declared schema, defaulting a null ``final_url`` to ``url``."""
    return tables.read_pages(spark, tables.table_path(data_dir, "page_captures"))


def flag_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag captures that were blocked by the sign-up wall and those usable for extraction."""
    return pages.flag_blocked(_captures(spark, data_dir))


def compact_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captures into a page store in two batches, oldest first, and return its contents."""
    store = loading.open_page_store(spark, new_folder_path(spark, "page-store"))
    for batch in split_by_range(_captures(spark, data_dir), "page_id", parts=2):
        store.merge(batch)
    html_chars = length("html").cast("long").alias("html_chars")
    return store.read().select("url", "page_id", "final_url", "captured_at", html_chars)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's plain text, the input to the contact and activity code rules."""
    return extraction.extract_page_text(_captures(spark, data_dir))


def first_profile_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's first profile link and count the distinct profiles it links to."""
    return extraction.first_profile_link(_captures(spark, data_dir))


def faq_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's FAQ blocks and their bold values."""
    return extraction.extract_faq_blocks(_captures(spark, data_dir))


def extract_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all revenue values from the FAQ blocks, including those for prior years."""
    return extraction.extract_revenue(_captures(spark, data_dir))


def extract_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all employee counts from the FAQ blocks."""
    return extraction.extract_employees(_captures(spark, data_dir))


def first_faq_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first revenue, employee count and city from each capture's FAQ blocks."""
    return extraction.extract_first_faq_values(_captures(spark, data_dir))


def match_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each address block against the ``cities`` lookup table instead of the built-in list."""
    return places.match_city(
        faq_blocks(spark, data_dir), tables.read_table(spark, data_dir, "cities")
    )


def extract_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company name from each capture's headings."""
    return extraction.extract_name(_captures(spark, data_dir))


def extract_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's first email, skipping directory-owned, placeholder and no-reply addresses."""
    return extraction.extract_email(_captures(spark, data_dir))


def extract_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's phone number, preferring international format, then national format."""
    return extraction.extract_phone(_captures(spark, data_dir))


def extract_activity_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's labelled activity code, falling back to the first four-digit sequence."""
    return extraction.extract_activity_code(_captures(spark, data_dir))


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a seven-field profile record for every capture that has HTML."""
    records, _ = loading.extract_profiles(
        _captures(spark, data_dir), new_folder_path(spark, "profiles")
    )
    return records


def extract_other_sites(
    spark: SparkSession,
    data_dir: str,
    denied_email_words: tuple[str, ...] = ("noreply",),
) -> DataFrame:
    """Extract name, email and phone from other sites' pages, which need a different email denylist."""
    rules = replace(DEFAULT_RULES, denied_email_words=denied_email_words)
    return extraction.extract_name_and_contacts(
        tables.read_table(spark, data_dir, "pages"), rules
    )


def contact_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all emails and phones from each capture as candidates for additional or better contacts."""
    return extraction.contact_candidates(_captures(spark, data_dir))


def frequent_page_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denylist candidates: contacts that appear on at least 1% of all URLs."""
    return monitoring.frequent_page_contacts(_captures(spark, data_dir))


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fill rates per field and flag sharp drops that suggest a page layout change."""
    return monitoring.extraction_drift(_captures(spark, data_dir))


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of company fields from successive captures of the same profile."""
    return monitoring.profile_changes(_captures(spark, data_dir))


def profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links from each company profile to other profiles."""
    return links.profile_links(_captures(spark, data_dir))


def profile_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score profiles by the strength of their inbound links from other profiles."""
    return links.profile_link_rank(_captures(spark, data_dir))


def resolve_moved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed profile's redirect chain to its final URL, flagging redirect loops."""
    return links.resolve_moved_profiles(_captures(spark, data_dir))


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "page_captures")
