"""Audit and clean stored result records. Cleaning preserves every row and requires no shuffle."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from firmframe.functions import cleaning, contacts
from firmframe.functions.text import empty_to_null, is_true
from firmframe.schemas import PROFILE_FIELDS, REQUIRED_COLUMNS, RESULT_COLUMNS

Rule = Callable[[Column], Column]

FOLDED_COLUMNS = ("naziv", "email", "grad", "web")
PREVIEW_COLUMNS = ("naziv", "pib", "telefon", "kd")
PREVIEW_ROWS = 5

# Cleaning rule for each column. Every rule converts empty strings to null.
REPAIRS: dict[str, Rule] = {
    "pib": cleaning.repair_pib,
    "telefon": cleaning.repair_phone,
    "kd": cleaning.repair_activity_code,
    **dict.fromkeys(FOLDED_COLUMNS, cleaning.fold_letters),
}

# Metric name and issue predicate for each audited column.
AUDITS: dict[str, tuple[str, Rule]] = {
    "pib": ("pib_issues", cleaning.pib_is_damaged),
    "telefon": ("phone_issues", cleaning.phone_is_damaged),
    "kd": ("kd_issues", cleaning.activity_code_is_damaged),
    "naziv": ("diacritic_issues", cleaning.has_diacritics),
}


def normalize_pib(results: DataFrame) -> DataFrame:
    """Restore tax IDs to their eight-character format."""
    return _apply_repairs(results, "pib")


def normalize_phone(results: DataFrame) -> DataFrame:
    """Repair phone numbers that were parsed as floats."""
    return _apply_repairs(results, "telefon")


def normalize_kd(results: DataFrame) -> DataFrame:
    """Repair activity codes that were parsed as floats."""
    return _apply_repairs(results, "kd")


def fold_diacritics(results: DataFrame) -> DataFrame:
    """Remove local diacritics from the name, email, city and website columns, if present."""
    return _apply_repairs(results, *FOLDED_COLUMNS)


def clean_results(results: DataFrame) -> DataFrame:
    """Apply each cleaning rule once and convert empty values to null. Other columns are unchanged."""
    require_columns(results)
    numeric_columns = [
        name for name in ("prihod", "broj_zaposlenih") if name in results.columns
    ]
    return _apply_repairs(results, *REPAIRS).withColumns(
        {name: empty_to_null(col(name)) for name in numeric_columns}
    )


def require_columns(results: DataFrame) -> None:
    missing = [name for name in REQUIRED_COLUMNS if name not in results.columns]
    if missing:
        raise ValueError(f"The results lack these columns: {', '.join(missing)}")


def issue_count(column: str) -> Column:
    """Return an aggregate expression counting the values of an audited column that need cleaning."""
    metric_name, is_issue = AUDITS[column]
    return count_if(is_issue(col(column))).alias(metric_name)


def audit_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count and all four issue counts."""
    return [count("*").alias("n_rows"), *map(issue_count, AUDITS)]


def audit_results(results: DataFrame) -> DataFrame:
    """Compute a one-row summary of record and issue counts in a single pass."""
    return results.agg(*audit_aggregates())


def run_quality(results: DataFrame) -> DataFrame:
    """Summarize column completeness and data quality issues for each run."""
    non_empty_counts = (
        count_if(col(name) != "").alias(f"n_{name}") for name in RESULT_COLUMNS
    )
    n_empty = count_if(concat_ws("", *PROFILE_FIELDS) == "").alias("n_empty")
    n_rows, *issue_counts = audit_aggregates()
    return results.groupBy("run_id").agg(
        n_rows, *non_empty_counts, n_empty, *issue_counts
    )


def validate_phone(results: DataFrame) -> DataFrame:
    """Strip separators from each non-empty phone number and flag whether its format is valid."""
    return (
        results.filter(col("telefon") != "")
        .select(
            "row_id",
            "telefon",
            contacts.strip_phone_separators(col("telefon")).alias("compact"),
        )
        .withColumn("is_valid", contacts.is_valid_phone(col("compact")))
    )


def preview(results: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` records by ``row_id``, cleaned and numbered."""
    position = row_number().over(Window.orderBy("row_id"))
    first_rows = (
        results.orderBy("row_id").limit(n_rows).withColumn("position", position)
    )
    return clean_results(first_rows).select("position", "row_id", *PREVIEW_COLUMNS)


def cleaning_changes(results: DataFrame) -> DataFrame:
    """Return one row per non-empty value that cleaning changes or that still fails the audit afterwards."""

    def build_audit_entry(name: str) -> Column:
        old, new = col(name), col(f"new_{name}")
        is_changed = ~old.eqNullSafe(new)
        is_flagged = is_true(AUDITS[name][1](new)) if name in AUDITS else lit(False)
        entry = struct(
            lit(name).alias("field"),
            old.alias("old_value"),
            new.alias("new_value"),
            is_changed.alias("changed"),
            is_flagged.alias("still_flagged"),
        )
        return when((old != "") & (is_changed | is_flagged), entry)

    repaired = results.withColumns(
        {f"new_{name}": _repair_column(name) for name in REPAIRS}
    )
    audit_entries = repaired.select(
        "row_id", inline(array(*map(build_audit_entry, REPAIRS)))
    )
    return audit_entries.filter(isnotnull("field"))


def _apply_repairs(results: DataFrame, *columns: str) -> DataFrame:
    return results.withColumns(
        {name: _repair_column(name) for name in columns if name in results.columns}
    )


@cache
def _repair_column(name: str) -> Column:
    return REPAIRS[name](col(name))
