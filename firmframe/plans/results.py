"""Queries that read, write, audit and clean stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from firmframe.jobs import cleaning as cleaning_jobs
from firmframe.jobs import loading
from firmframe.operators import cleaning, companies, keys, result_files
from firmframe.operators.frames import build_range_predicates, split_by_range
from firmframe.operators.ordered import sort_globally
from firmframe.schemas import RESULT_COLUMNS, STORED_COLUMNS
from firmframe.sources import result_csv
from firmframe.sources.tables import read_table
from firmframe.sources.workspace import new_folder_path


def read_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records to CSV, including the optional website column, and read them back as strings."""
    return result_csv.read_results_csv(
        spark,
        _export_result_csv(_read_result_rows(spark, data_dir).select(*STORED_COLUMNS)),
    )


def append_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the runs to a result CSV in two batches, earlier runs first, and return its contents."""
    path = new_folder_path(spark, "results")
    for batch_df in split_by_range(
        _read_result_rows(spark, data_dir), "run_id", parts=2
    ):
        result_csv.append_results_csv(batch_df.select(*RESULT_COLUMNS), path)
    return result_csv.read_results_csv(spark, path)


def overwrite_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a result CSV in place without its website column and return its contents."""
    path = _export_result_csv(
        _read_result_rows(spark, data_dir).select(*STORED_COLUMNS)
    )
    result_csv.overwrite_results_csv(
        result_csv.read_results_csv(spark, path).drop("web"), path
    )
    return result_csv.read_results_csv(spark, path)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queued keys and the stored records."""
    n_keys = (
        keys.clean_keys(read_table(spark, data_dir, "key_lines"))
        .agg(count("*"))
        .scalar()
    )
    row_count_df = _read_result_rows(spark, data_dir).agg(count("*").alias("n_rows"))
    return row_count_df.select(n_keys.alias("n_keys"), "n_rows")


def audit_pib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tax IDs that contain a dot or are not eight characters long."""
    return _read_result_rows(spark, data_dir).agg(cleaning.issue_count("pib"))


def audit_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone numbers that contain '.0' or are mobile numbers missing their leading zero."""
    return _read_result_rows(spark, data_dir).agg(cleaning.issue_count("telefon"))


def audit_kd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity codes that contain '.0'."""
    return _read_result_rows(spark, data_dir).agg(cleaning.issue_count("kd"))


def audit_diacritics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company names that contain local diacritics."""
    return _read_result_rows(spark, data_dir).agg(cleaning.issue_count("naziv"))


def audit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and all four audit counts in a single pass."""
    return cleaning.audit_results(_read_result_rows(spark, data_dir))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completeness and data quality issues for each previous run."""
    return cleaning.run_quality(_read_result_rows(spark, data_dir))


def validate_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each stored phone number."""
    return cleaning.validate_phone(_read_result_rows(spark, data_dir))


def normalize_pib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized tax ID."""
    return cleaning.normalize_pib(
        _read_result_rows(spark, data_dir).select("row_id", "pib")
    )


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's repaired phone number."""
    return cleaning.normalize_phone(
        _read_result_rows(spark, data_dir).select("row_id", "telefon")
    )


def normalize_kd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized activity code."""
    return cleaning.normalize_kd(
        _read_result_rows(spark, data_dir).select("row_id", "kd")
    )


def fold_diacritics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's name, email, city and website with local diacritics folded to ASCII."""
    return cleaning.fold_diacritics(
        _read_result_rows(spark, data_dir).select("row_id", *cleaning.FOLDED_COLUMNS)
    )


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned records for a spot check."""
    return cleaning.preview(_read_result_rows(spark, data_dir))


def cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that cleaning would change or fail to repair, for review before overwriting."""
    return cleaning.cleaning_changes(_read_result_rows(spark, data_dir))


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on a CSV copy of the stored records and return the cleaned records."""
    results_df = _read_result_rows(spark, data_dir)
    path = _export_result_csv(results_df)
    cleaning_jobs.clean_results(spark, path)
    typed_columns = (
        col(field.name).cast(field.dataType) for field in results_df.schema
    )
    return result_csv.read_results_csv(spark, path).select(*typed_columns)


def keep_record_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record positions after three appends of increasing size and cleaning; flag each company's latest."""
    results_df = _read_result_rows(spark, data_dir)
    path = new_folder_path(spark, "results")
    boundaries = (
        results_df.agg(percentile_approx("row_id", [0.2, 0.5])).first()[0] or []
    )
    for predicate in build_range_predicates("row_id", boundaries):
        result_csv.append_results_csv(
            sort_globally(results_df.filter(predicate), "row_id").select(
                *RESULT_COLUMNS
            ),
            path,
        )
    cleaning_jobs.clean_results(spark, path)
    flagged_df = companies.flag_latest_records(
        result_csv.read_with_position(spark, path)
    )
    return flagged_df.select("position", *RESULT_COLUMNS, "is_newest")


def validate_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw result file has the structure and columns required for cleaning."""
    return result_files.validate_result_files(
        result_files.parse_result_files(_files(spark, data_dir))
    )


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all valid result files, regardless of column order."""
    loaded_df = loading.load_result_files(
        _files(spark, data_dir), new_folder_path(spark, "loaded-files")
    )
    return loaded_df.drop("other_cells")


def clean_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each valid result file and read back its records."""
    cleaned_df = cleaning_jobs.clean_result_files(
        _files(spark, data_dir), new_folder_path(spark, "files")
    )
    return result_files.explode_file_records(
        result_files.parse_result_files(cleaned_df)
    ).drop("other_cells")


def salvage_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected result files and return each with the repair applied to it."""
    return loading.salvage_result_files(
        _files(spark, data_dir), new_folder_path(spark, "salvaged")
    )


def _read_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_rows")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_files")


def _export_result_csv(df: DataFrame) -> str:
    """Export the rows unchanged to a new result CSV and return its path."""
    path = new_folder_path(df.sparkSession, "results")
    result_csv.append_results_csv(df, path)
    return path
