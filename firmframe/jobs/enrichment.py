"""Enrichment jobs that look up keys in captured pages and write the records to a result CSV."""

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from firmframe.functions.cleaning import repair_pib
from firmframe.jobs.cleaning import CleaningReport, clean_results
from firmframe.operators import lookup
from firmframe.operators.keys import (
    keys_to_uploads,
    clean_keys,
    decode_uploads,
    get_rejected_uploads,
    extract_upload_keys,
)
from firmframe.operators.ordered import sort_globally
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import PROFILE_FIELDS
from firmframe.sources import result_csv
from firmframe.sources.folders import Location, replace_table
from firmframe.sources.key_files import LINE_ORDER, read_key_lines
from firmframe.sources.tables import read_pages
from firmframe.sources.workspace import (
    materialize,
    materialize_measured,
    scratch_tables,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Counts of saved and total key lines, plus the path to the table of skipped keys."""

    n_saved: int
    n_keys: int
    skipped_path: str = field(default="", compare=False)


@dataclass(frozen=True)
class ResumeReport:
    """Distinct key counts, plus one row per key looked up in this run."""

    n_done: int
    n_saved: int
    n_open: int
    attempts: DataFrame


def enrich_companies(
    spark: SparkSession,
    keys_path: str,
    captures_path: str,
    output_path: str,
    run_name: str | None = None,
    rules: SiteRules = DEFAULT_RULES,
) -> RunReport | None:
    """Look up every key in the key files and append the matched records to the result CSV.

    Records preserve the input key order. Skipped keys are written with their ``status`` to a table named
    after the run in ``OUTPUT.skipped``. If the keys cannot be read or a write fails, the error propagates
    and the CSV is unchanged. A run with a ``run_name`` is idempotent: repeating it is a no-op that
    returns ``None``.
    """
    if run_name in result_csv.list_run_names(spark, output_path):
        log.info("Run %s is already in %s", run_name, output_path)
        return None
    run_name = result_csv.validate_run_name(run_name or uuid.uuid4().hex)
    sort_cols = ("key_file", *LINE_ORDER)
    skipped_path = f"{output_path.rstrip('/')}.skipped/{run_name}"
    with scratch_tables():
        keys = materialize(clean_keys(read_key_lines(spark, keys_path)))
        enriched_df, (n_saved, n_keys) = materialize_measured(
            lookup.enrich_keys(keys, read_pages(spark, captures_path), rules),
            struct(count_if(lookup.is_saved()), count("*")),
        )
        Location(spark, skipped_path).replace(
            lookup.get_skipped_keys(enriched_df, *sort_cols).write.parquet
        )
        records = sort_globally(
            lookup.to_result_record(enriched_df, *sort_cols), *sort_cols
        ).drop(*sort_cols)
        result_csv.append_results_csv(records, output_path, run_name)
    report = RunReport(n_saved, n_keys, skipped_path)
    log.info(
        "Saved %d of %d keys to %s; the others are in %s",
        n_saved,
        n_keys,
        output_path,
        skipped_path,
    )
    return report


def enrich_and_clean(
    spark: SparkSession,
    keys_path: str,
    captures_path: str,
    results_path: str,
    run_name: str,
    rules: SiteRules = DEFAULT_RULES,
) -> tuple[RunReport | None, CleaningReport | None]:
    """Append an enrichment run to the result CSV, then clean the entire CSV.

    To resume after an interruption, rerun with the same ``run_name``; completed stages return ``None``.
    """
    run_report = enrich_companies(
        spark, keys_path, captures_path, results_path, run_name, rules
    )
    return run_report, clean_results(spark, results_path)


def resume_enrichment(
    key_lines: DataFrame,
    captures: DataFrame,
    results_path: str,
    rules: SiteRules = DEFAULT_RULES,
) -> ResumeReport:
    """Look up only the keys missing from the result CSV and append one record per matched key.

    A key counts as processed if it matches a stored tax ID in either its raw or its repaired form.
    """
    spark = key_lines.sparkSession
    key_counts = clean_keys(key_lines).groupBy("pib").agg(count("*").alias("n_lines"))
    input_metrics = Observation()
    output_metrics = Observation()
    flagged_keys = key_counts.join(
        _read_processed_keys(spark, results_path), "pib", "left"
    )
    flagged_keys = materialize(
        flagged_keys.observe(input_metrics, count("done").alias("n_done"))
    )
    enriched_df = lookup.look_up_fields(
        flagged_keys.filter(isnull("done")), captures, rules
    )

    is_saved = lookup.is_saved()
    profile_cols = (
        when(is_saved, coalesce(name, lit(""))).alias(name) for name in PROFILE_FIELDS
    )
    attempts = materialize(
        enriched_df.select("pib", "n_lines", "status", *profile_cols).observe(
            output_metrics,
            count_if(is_saved).alias("n_saved"),
            count_if(~is_saved).alias("n_open"),
        )
    )
    report = ResumeReport(**input_metrics.get, **output_metrics.get, attempts=attempts)
    if report.n_saved:
        result_csv.append_results_csv(lookup.to_result_record(attempts), results_path)
    log.info(
        "Keys done before: %d, saved: %d, open: %d",
        report.n_done,
        report.n_saved,
        report.n_open,
    )
    return report


def enrich_key_files(
    uploads: DataFrame,
    captures: DataFrame,
    output_dir: str,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich uploaded key files in bulk and return the saved, skipped and total key counts per upload.

    Writes a ``results`` CSV to ``output_dir``, where ``upload_id`` and ``seq`` identify each record's
    upload and order. Also writes four tables: ``skipped`` (skipped keys with their status), ``retry``
    (the same keys in upload format), ``rejected`` (invalid uploads) and ``summary``.
    """
    decoded_df = decode_uploads(uploads)
    file_names = uploads.select("upload_id", "file_name")
    replace_table(get_rejected_uploads(decoded_df), f"{output_dir}/rejected")
    with scratch_tables():
        enriched_df = materialize(
            lookup.enrich_keys(
                materialize(extract_upload_keys(decoded_df)), captures, rules
            )
        )
        records = lookup.to_result_record(enriched_df, "upload_id", "seq")
        Location(uploads.sparkSession, f"{output_dir}/results").replace(
            result_csv.csv_writer(records).save
        )
        skipped_df = replace_table(
            lookup.get_skipped_keys(enriched_df, "upload_id", "seq"),
            f"{output_dir}/skipped",
        )
        replace_table(
            file_names.join(keys_to_uploads(skipped_df), "upload_id"),
            f"{output_dir}/retry",
        )

        is_saved = lookup.is_saved()
        counts = enriched_df.groupBy("upload_id").agg(
            count_if(is_saved), count_if(~is_saved), count("*")
        )
        summary = file_names.join(
            counts.toDF("upload_id", "n_saved", "n_skipped", "n_keys"),
            "upload_id",
            "left",
        )
        return replace_table(summary.fillna(0), f"{output_dir}/summary")


def enrich_with_capture_fallback(
    key_lines: DataFrame,
    captures: DataFrame,
    output_path: str,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return one record per key, falling back to older captures if the latest is unusable."""
    return replace_table(
        lookup.enrich_without_walls(clean_keys(key_lines), captures, rules), output_path
    )


def _read_processed_keys(spark: SparkSession, results_path: str) -> DataFrame:
    if not Location(spark, results_path).current().exists():
        return spark.createDataFrame([], "pib string, done boolean")
    pib = col("pib")
    results_df = result_csv.read_results_csv(spark, results_path)
    pib_variants = results_df.select(explode(array(pib, repair_pib(pib))).alias("pib"))
    return pib_variants.distinct().withColumn("done", lit(True))
