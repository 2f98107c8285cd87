"""Queries that prepare lookup keys and enrich them from page captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmframe.functions.cleaning import is_valid_pib
from firmframe.jobs import enrichment, loading, publishing
from firmframe.operators import cleaning, companies, keys, links, lookup, run_reports
from firmframe.schemas import PROFILE_FIELDS, RESULT_COLUMNS, STORED_COLUMNS
from firmframe.sources import key_files
from firmframe.sources.result_csv import (
    append_results_csv,
    read_part_files,
    read_results_csv,
)
from firmframe.sources.tables import read_table, table_path
from firmframe.sources.workspace import new_folder_path


def read_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the queued lines to key files and read them back as a job would."""
    return key_files.read_key_lines(spark, _export_key_files(spark, data_dir)).select(
        "value"
    )


def clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed key from each non-blank line."""
    return keys.clean_keys(_lines(spark, data_dir).drop("queued_at"))


def with_search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the search URL to each key line, for use by an external crawler."""
    return keys.with_search_url(clean_keys(spark, data_dir))


def number_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the keys within each file in input order."""
    return keys.number_keys(clean_keys(spark, data_dir))


def key_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each key file for malformed, duplicate and previously requested tax IDs."""
    return keys.key_list_quality(_lines(spark, data_dir))


def load_key_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the numbered keys from all valid UTF-8 uploads."""
    return loading.load_key_files(
        read_table(spark, data_dir, "key_uploads"), new_folder_path(spark, "keys")
    )


def join_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct key to its search page and that page's first profile link."""
    requested_keys = lookup.get_distinct_keys(clean_keys(spark, data_dir))
    joined = lookup.join_search_pages(requested_keys, _captures(spark, data_dir))
    return joined.select("pib", "search_url", "search_page_id", "profile_url")


def join_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct key to its profile capture, whose timestamp indicates data freshness."""
    joined = lookup.join_profile_pages(
        join_search_pages(spark, data_dir), _captures(spark, data_dir)
    )
    return joined.select("pib", "profile_url", "profile_page_id", "captured_at")


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key line's source pages and lookup status: saved, no profile or failed."""
    lines = _lines(spark, data_dir).select("line_id", "value")
    return run_reports.classify_line_outcomes(lines, _captures(spark, data_dir))


def to_result_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result record each key line would produce, without writing it (dry run)."""
    enriched = lookup.enrich_keys(
        clean_keys(spark, data_dir), _captures(spark, data_dir)
    )
    return lookup.to_result_record(enriched, "line_id")


def enrich_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main enrichment job on the queued keys and read back the result CSV."""
    output_path = new_folder_path(spark, "results")
    captures_path = table_path(data_dir, "page_captures")
    enrichment.enrich_companies(
        spark, _export_key_files(spark, data_dir), captures_path, output_path
    )
    return read_results_csv(spark, output_path).fillna("")


def enrich_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new run to a copy of the stored results, then clean and return all rows."""
    results_path = _export_result_csv(spark, data_dir, RESULT_COLUMNS)
    captures_path = table_path(data_dir, "page_captures")
    enrichment.enrich_and_clean(
        spark, _export_key_files(spark, data_dir), captures_path, results_path, "queued"
    )
    return read_results_csv(spark, results_path)


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume enrichment for keys with no stored record and return their outcomes."""
    lines = _lines(spark, data_dir)
    captures = _captures(spark, data_dir)
    results_path = _export_result_csv(spark, data_dir, STORED_COLUMNS)
    return enrichment.resume_enrichment(lines, captures, results_path).attempts


def enrich_key_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every uploaded key file and return each record with its position in that file."""
    output_path = new_folder_path(spark, "upload-results")
    uploads = read_table(spark, data_dir, "key_uploads")
    enrichment.enrich_key_files(uploads, _captures(spark, data_dir), output_path)
    numeric_columns = {name: col(name).cast("long") for name in ("upload_id", "seq")}
    return (
        read_part_files(spark, f"{output_path}/results")
        .withColumns(numeric_columns)
        .fillna("")
    )


def report_skipped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the uploaded key files and return each skipped key with the reason."""
    output_path = new_folder_path(spark, "upload-results")
    uploads = read_table(spark, data_dir, "key_uploads")
    enrichment.enrich_key_files(uploads, _captures(spark, data_dir), output_path)
    return spark.read.parquet(f"{output_path}/skipped")


def enrich_without_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return records from the latest usable captures, skipping sign-up walls and failed loads."""
    lines = _lines(spark, data_dir)
    captures = _captures(spark, data_dir)
    return enrichment.enrich_with_capture_fallback(
        lines, captures, new_folder_path(spark, "records")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, saved and skipped keys per key file."""
    return run_reports.run_summary(_lines(spark, data_dir), _captures(spark, data_dir))


def running_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of processed and saved keys within each key file."""
    lines = _lines(spark, data_dir).drop("queued_at")
    return run_reports.running_saved(
        run_reports.classify_line_outcomes(lines, _captures(spark, data_dir))
    )


def wrong_profile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved keys that do not appear in the text of their matched profile page."""
    return run_reports.wrong_profile_matches(
        _lines(spark, data_dir), _captures(spark, data_dir)
    )


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs to capture next, with the number of lines and keys that need each."""
    return run_reports.capture_gaps(_lines(spark, data_dir), _captures(spark, data_dir))


def related_profile_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles reachable by links from the requested companies, with their hop counts."""
    return links.related_profile_reach(
        clean_keys(spark, data_dir), _captures(spark, data_dir)
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fresh run with stored results to find new, changed, unchanged and unrefreshed companies."""
    records = companies.get_valid_company_records(
        read_table(spark, data_dir, "result_rows")
    )
    valid_keys = lookup.get_distinct_keys(clean_keys(spark, data_dir)).filter(
        is_valid_pib(col("pib"))
    )
    fresh_records = lookup.to_result_record(
        lookup.look_up_fields(valid_keys, _captures(spark, data_dir))
    )
    stored_records = companies.get_latest_records(records, *PROFILE_FIELDS)
    return companies.reconcile(stored_records, cleaning.clean_results(fresh_records))


def build_profile_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a register of all companies with a captured profile, requested or not."""
    requested_keys = clean_keys(spark, data_dir)
    captures = _captures(spark, data_dir)
    return publishing.publish_profile_register(
        captures, requested_keys, new_folder_path(spark, "register")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_lines")


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_captures")


def _export_key_files(spark: SparkSession, data_dir: str) -> str:
    """Export the queued lines unchanged, for jobs that read key files."""
    path = new_folder_path(spark, "key-files")
    key_files.write_key_lines(_lines(spark, data_dir), path)
    return path


def _export_result_csv(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> str:
    """Export the stored records unchanged, so that a job can append to a copy of them."""
    path = new_folder_path(spark, "results")
    append_results_csv(
        read_table(spark, data_dir, "result_rows").select(*columns), path
    )
    return path
