"""Learn where each field appears on a page, to propose extraction rules after a site layout change.

A profile page shows its tax ID, and stored records provide that company's known values. Each text
snippet on the page is parsed as every candidate field and compared with those values. A location
(a selector plus the label preceding the text) that matches consistently becomes a rule. Support is
counted per company, so a frequently captured page does not skew the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from firmframe.functions import cleaning, fields
from firmframe.functions.contacts import uniform_email, uniform_phone
from firmframe.functions.text import (
    all_matches,
    empty_to_null,
    first_match,
    null_to_empty,
)
from firmframe.functions.times import utc_day
from firmframe.operators.extraction import PROFILE_PARTS, profile_columns
from firmframe.operators.frames import with_columns_once
from firmframe.operators.joins import salted_join
from firmframe.operators.pages import parse_pages, filter_usable_profiles
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import PROFILE_FIELDS
from firmframe.sources.workspace import materialize

# Normalize each field so that equivalent stored and extracted values compare equal.
_FIELD_NORMALIZERS = {
    "naziv": cleaning.name_key,
    "email": lambda value: uniform_email(cleaning.fold_letters(value)),
    "telefon": uniform_phone,
    "kd": cleaning.padded_activity_code,
    "prihod": lambda value: cleaning.parse_revenue(value).cast("string"),
    "broj_zaposlenih": lambda value: cleaning.parse_employees(value).cast("string"),
    "grad": cleaning.name_key,
}

# Per field: the character class a snippet must contain to be parsed, and the parser for its value.
_FIELD_PARSERS = {
    "naziv": ("letter", lambda text: text),
    "email": ("at_sign", lambda text: first_match(text, r"(?<!\S)[^\s@]++@\S++")),
    "telefon": ("digit", lambda text: first_match(text, r"[0-9][^\p{L}]{7,}+")),
    "kd": ("digit", fields.guessed_activity_code),
    "prihod": ("digit", fields.first_amount),
    "broj_zaposlenih": ("digit", fields.first_head_count),
    "grad": ("letter", lambda text: substring_index(text, ",", -1)),
}
_CHAR_CLASS_PATTERNS = {"letter": r"\p{L}", "at_sign": "@", "digit": "[0-9]"}

_LOCATION_COLUMNS = ("field", "selector", "label")


def learn_extraction_rules(
    captures: DataFrame,
    records: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    min_companies: int = 3,
    min_precision: float = 0.5,
) -> DataFrame:
    """Return one row per page location that usually contains a field's known value.

    ``n_companies`` counts the companies with a candidate value at the location, ``n_matched`` those
    whose candidate matches a known value, and ``n_missed`` the matched ones for which the current rules
    extract a different value or none. A location is ``proposed`` as a new rule if most matches are missed;
    ``first_day`` and ``last_day`` give the date range in which it was observed.
    """
    known_values = _known_values(records).withColumn("is_known", lit(True))
    is_match = isnotnull("is_known")
    per_company = materialize(
        _extract_candidate_values(_company_snippets(captures, rules))
        # Deduplicate across repeated captures so each value appears once per location.
        .groupBy("pib", "value", "extracted", *_LOCATION_COLUMNS)
        .agg(*_date_range_aggregates())
        .join(known_values, ["pib", "field", "value"], "left")
        .groupBy(struct("pib", "field").alias("subject"), *_LOCATION_COLUMNS)
        .agg(
            bool_or(is_match).alias("matched"),
            bool_or(is_match & ~col("extracted")).alias("missed"),
            *_date_range_aggregates(),
        )
    )
    # A stored value not found on any page is stale and must not lower any location's precision.
    matched_subjects = per_company.filter("matched").select("subject").distinct()
    n_matched = col("n_matched")
    return (
        salted_join(
            per_company, matched_subjects, "subject", spread_by=_LOCATION_COLUMNS
        )
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            count("*").alias("n_companies"),
            count_if("matched").alias("n_matched"),
            count_if("missed").alias("n_missed"),
            *_date_range_aggregates(),
        )
        .withColumn("precision", n_matched / col("n_companies"))
        .filter((n_matched >= min_companies) & (col("precision") >= min_precision))
        .withColumn("proposed", 2 * col("n_missed") > n_matched)
    )


def _date_range_aggregates() -> list[Column]:
    return [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]


def _field_fingerprints() -> Column:
    """Return an array with the hash of each field's normalized value, or null where it is null or empty."""
    normalized_values = (_FIELD_NORMALIZERS[name](col(name)) for name in PROFILE_FIELDS)
    empty_hash = xxhash64(lit(""))
    return array(
        *(
            nullif(xxhash64(null_to_empty(value)), empty_hash)
            for value in normalized_values
        )
    )


def _unpivot_fields(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per non-empty field, with its index ``at``, its name and its fingerprint."""
    values = df.select(*id_cols, posexplode(_field_fingerprints()).alias("at", "value"))
    return values.dropna(subset="value").withColumn(
        "field", lit(list(PROFILE_FIELDS))[values.at]
    )


def _known_values(records: DataFrame) -> DataFrame:
    return _unpivot_fields(records, "pib").drop("at").distinct()


def _company_snippets(captures: DataFrame, rules: SiteRules) -> DataFrame:
    """Return each company's distinct text snippets.

    ``present`` holds the fingerprints of the values that the current rules extract from the page.
    """
    pages = filter_usable_profiles(captures, rules).select("captured_at", "html")
    parsed = parse_pages(pages, *PROFILE_PARTS, "snippets", rules=rules)
    page_pib = first_match(parsed.text, "(?<![0-9])[0-9]{8}(?![0-9])")
    profiles = with_columns_once(parsed, pib=page_pib, **profile_columns(rules)).dropna(
        subset="pib"
    )
    day = utc_day(profiles.captured_at)
    return (
        profiles.withColumns(
            {"present": _field_fingerprints(), "first_day": day, "last_day": day}
        )
        .select("pib", "present", "first_day", "last_day", inline("snippets"))
        .groupBy("pib", "present", "selector", "lead", "text")
        .agg(*_date_range_aggregates())
    )


def _extract_candidate_values(snippets: DataFrame) -> DataFrame:
    """Return each snippet's candidate field values, flagging those the current rules already extract."""
    # The label is either inline, as in 'Tel: 067 111 222', or at the end of the preceding text.
    inline_label = regexp_extract("text", r"\A[\p{L}\s-]++:", 0)
    label_text = coalesce(empty_to_null(col("own_label")), "lead")
    label_words = all_matches(lower(label_text), r"[\p{L}-]+")
    value_text = substr("text", length("own_label") + 1)
    labelled = with_columns_once(
        snippets.withColumn("own_label", inline_label),
        label=substring_index(array_join(label_words, " "), " ", -2),
        rest=value_text,
        **{
            name: value_text.rlike(pattern)
            for name, pattern in _CHAR_CLASS_PATTERNS.items()
        },
    )
    field_exprs = {
        name: when(col(char_class), parse(labelled.rest))
        for name, (char_class, parse) in _FIELD_PARSERS.items()
    }
    id_cols = ("pib", "present", "selector", "label", "first_day", "last_day")
    candidates = _unpivot_fields(with_columns_once(labelled, **field_exprs), *id_cols)
    return candidates.withColumn(
        "extracted", candidates.value.eqNullSafe(candidates.present[candidates.at])
    )
