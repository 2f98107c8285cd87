"""Jobs that clean the accumulated result CSV in place or clean stored result files in bulk."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from firmframe.operators import cleaning, result_files
from firmframe.sources import result_csv
from firmframe.sources.folders import Location, replace_table
from firmframe.sources.workspace import cached, scratch_tables

log = logging.getLogger(__name__)

# Run name recorded when the cleaning job overwrites a result CSV.
_CLEANED_MARKER = ".cleaned"


@dataclass(frozen=True)
class CleaningReport:
    """Audit counts from before cleaning, plus a preview of the first cleaned rows."""

    n_rows: int
    pib_issues: int
    phone_issues: int
    kd_issues: int
    diacritic_issues: int
    preview: list[Row]


def clean_results(spark: SparkSession, path: str) -> CleaningReport | None:
    """Audit the result CSV and overwrite it with the cleaned rows, preserving row order.

    Repairs are not idempotent ('1.0.0' would lose one '.0' per run), so if nothing has been appended
    since the last cleaning, the CSV is left unchanged and ``None`` is returned. This makes the job safe
    to rerun after an interruption at any point.
    """
    Location(spark, path).finish_replacement()
    if result_csv.list_run_names(spark, path)[-1:] == [_CLEANED_MARKER]:
        log.info("%s is already clean", path)
        return None
    audit = Observation()
    with scratch_tables():
        raw_df = result_csv.read_in_order(spark, path)
        cleaning.require_columns(raw_df)
        cleaned_df = cleaning.clean_results(
            raw_df.observe(audit, *cleaning.audit_aggregates())
        )
        result_csv.overwrite_results_csv(cleaned_df, path, _CLEANED_MARKER)
    preview = result_csv.read_first_records(
        spark, path, cleaning.PREVIEW_ROWS, cleaning.PREVIEW_COLUMNS
    )
    report = CleaningReport(**audit.get, preview=preview)
    log.info("Cleaned %s: %s", path, report)
    return report


def clean_result_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Clean all valid files and return the written table of cleaned content and audit counts.

    The table is written to ``cleaned`` under ``output_dir``. Invalid files are listed in ``rejected``.
    """
    with cached(result_files.parse_result_files(files)) as parsed_df:
        replace_table(
            result_files.get_rejected_files(parsed_df), f"{output_dir}/rejected"
        )
        return replace_table(
            result_files.clean_files(parsed_df), f"{output_dir}/cleaned"
        )
