"""Consolidate each company's stored records into its latest record, golden record and version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit, struct, when

from firmframe.functions.cleaning import is_valid_pib
from firmframe.functions.text import empty_to_null
from firmframe.operators.cleaning import clean_results
from firmframe.operators.frames import get_latest_per_key
from firmframe.operators.ordered import GroupOrder
from firmframe.schemas import (
    PROFILE_FIELDS,
    STORED_COLUMNS,
    STORED_FIELDS,
    string_columns_ddl,
)
from firmframe.sources.workspace import materialize

# Company name stored when a registration wall is scraped instead of a company profile.
REGISTRATION_WALL_NAME = "Registracija"

MASTER_SCHEMA = (
    f"{string_columns_ddl(STORED_COLUMNS)}, "
    "row_id bigint, run_id bigint, saved_at timestamp, first_saved_at timestamp"
)

_RECORD_ORDER_COLUMNS = ("saved_at", "row_id")


def get_valid_company_records(results: DataFrame) -> DataFrame:
    """Clean the stored records and keep those with a valid tax ID."""
    return clean_results(results).filter(is_valid_pib(col("pib")))


def to_master_rows(records: DataFrame) -> DataFrame:
    """Project records onto the master schema, initializing ``first_saved_at`` from ``saved_at``."""
    first_saved_at = records.saved_at.alias("first_saved_at")
    return records.select(
        *STORED_COLUMNS, "row_id", "run_id", "saved_at", first_saved_at
    )


def combine_master_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest master row per company, keeping the earliest ``first_saved_at``."""
    latest = get_latest_per_key(
        rows, "pib", _RECORD_ORDER_COLUMNS, F.min("first_saved_at").alias("_earliest")
    )
    return latest.drop("first_saved_at").withColumnRenamed(
        "_earliest", "first_saved_at"
    )


def get_latest_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from each company's latest record. Unused columns are not read or shuffled."""
    projected = records.select("pib", *fields, *_RECORD_ORDER_COLUMNS)
    return get_latest_per_key(projected, "pib", _RECORD_ORDER_COLUMNS).drop(
        *_RECORD_ORDER_COLUMNS
    )


def flag_latest_records(records: DataFrame) -> DataFrame:
    """Add ``is_newest``, which is true for the highest ``position`` of each non-null ``pib``."""
    records = materialize(records)
    latest = (
        records.dropna(subset="pib")
        .groupBy("pib")
        .agg(F.max("position").alias("position"))
    )
    # Join on position instead of tax ID to avoid a skewed join key.
    flagged = records.join(
        latest.select("position", lit(True).alias("is_newest")), "position", "left"
    )
    return flagged.fillna({"is_newest": False})


def coalesce_latest_values(records: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per company. Nulls never overwrite earlier values."""

    def get_latest_non_null(name: str) -> Column:
        return F.max(when(isnotnull(name), struct(*_RECORD_ORDER_COLUMNS, name)))[
            name
        ].alias(name)

    latest_values = map(get_latest_non_null, STORED_FIELDS)
    return (
        records.filter(~records.naziv.eqNullSafe(REGISTRATION_WALL_NAME))
        .groupBy("pib")
        .agg(
            *latest_values,
            count("*").alias("n_rows"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )


def build_company_history(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing a company's consecutive identical records into one version."""
    record_order = GroupOrder("pib", _RECORD_ORDER_COLUMNS)
    profile = struct(*PROFILE_FIELDS)
    sliced = record_order.slice(
        records.select("pib", *_RECORD_ORDER_COLUMNS, *PROFILE_FIELDS)
    )
    lagged = record_order.with_previous(sliced, "previous", profile)
    flagged = lagged.withColumn("differs", ~profile.eqNullSafe(lagged.previous)).drop(
        "previous"
    )
    versions = materialize(
        record_order.with_running_totals(
            materialize(flagged), version=col("differs").cast("int")
        )
        .groupBy("pib", "version", *PROFILE_FIELDS)
        .agg(F.min("saved_at").alias("valid_from"), count("*").alias("n_rows"))
    )
    end_times = versions.select(
        "pib",
        (versions.version - 1).alias("version"),
        versions.valid_from.alias("valid_to"),
    )
    return versions.join(end_times, ["pib", "version"], "left").select(
        "pib", "version", *PROFILE_FIELDS, "valid_from", "valid_to", "n_rows"
    )


def reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare two sets of cleaned records field by field. Each must have one row per company."""
    old, new = col("old"), col("new")
    joined = stored.select("pib", struct(*PROFILE_FIELDS).alias("old")).join(
        fresh.select("pib", struct(*PROFILE_FIELDS).alias("new")), "pib", "full"
    )
    field_diffs = (
        when(~old[name].eqNullSafe(new[name]), name) for name in PROFILE_FIELDS
    )
    status = (
        when(new.isNull(), "only_stored")
        .when(old.isNull(), "only_fresh")
        .when(old == new, "same")
        .otherwise("changed")
    )
    changed_fields = when(old != new, empty_to_null(concat_ws(",", *field_diffs)))
    return joined.select(
        "pib", status.alias("status"), changed_fields.alias("changed_fields")
    )
