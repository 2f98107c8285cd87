"""Company queries: master data, change history, contacts and market analytics."""

from pyspark.sql import DataFrame, SparkSession

from firmframe.jobs import publishing
from firmframe.operators import companies, contact_book, market, monitoring, similarity
from firmframe.operators.frames import split_by_range
from firmframe.sources.result_csv import read_part_files
from firmframe.sources.tables import read_table
from firmframe.sources.workspace import new_folder_path


def upsert_company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results into the company master in two batches, in run order, and return the table."""
    master = publishing.CompanyMaster(spark, new_folder_path(spark, "master"))
    for batch in split_by_range(_read_result_rows(spark, data_dir), "run_id", parts=2):
        master.merge(batch)
    return master.companies.read()


def best_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per company with the latest known value of each field."""
    return companies.coalesce_latest_values(_load_company_records(spark, data_dir))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each company's version history, excluding duplicates appended by reruns."""
    return publishing.publish_history(
        _load_company_records(spark, data_dir), new_folder_path(spark, "history")
    )


def check_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each company's activity code against the reference table."""
    latest = companies.get_latest_records(_load_company_records(spark, data_dir), "kd")
    return market.check_activity_codes(latest, _read_activity_codes(spark, data_dir))


def publish_typed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return companies with their sector and numeric revenue and employee count."""
    records = _load_company_records(spark, data_dir)
    codes = _read_activity_codes(spark, data_dir)
    return publishing.publish_typed_companies(
        records, codes, new_folder_path(spark, "typed")
    )


def export_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export companies with contact details to CSV and read the output back."""
    path = new_folder_path(spark, "contacts")
    publishing.export_contact_list(_load_company_records(spark, data_dir), path)
    return read_part_files(spark, path)


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts shared by multiple companies, e.g. from owners, bookkeepers, page footers or ads."""
    return contact_book.shared_contacts(_load_company_records(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components linked by shared contacts."""
    return contact_book.group_companies_by_contact(
        _load_company_records(spark, data_dir)
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names, which may indicate typos, name changes or sister companies."""
    return similarity.similar_company_names(_read_result_rows(spark, data_dir))


def city_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market size by city and sector, with subtotals."""
    return market.city_sector_totals(_load_typed_companies(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest companies per city and sector, with their market shares."""
    return market.top_companies(_load_typed_companies(spark, data_dir))


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely revenue parsing errors, such as a year read as revenue or a dropped decimal separator."""
    return market.revenue_outliers(_load_typed_companies(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate revenue quantiles per sector for benchmarking individual companies."""
    return market.compute_revenue_quantiles(_load_typed_companies(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct company and contact counts, and cumulative coverage."""
    return monitoring.estimate_distinct_coverage(_read_result_rows(spark, data_dir))


def _load_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.get_valid_company_records(_read_result_rows(spark, data_dir))


def _load_typed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.build_typed_companies(
        _load_company_records(spark, data_dir), _read_activity_codes(spark, data_dir)
    )


def _read_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_rows")


def _read_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_codes")
