"""Jobs that maintain the company master table and publish its derived datasets."""

from pyspark.sql import DataFrame, SparkSession

from firmframe.functions.cleaning import is_valid_pib, repair_pib
from firmframe.operators import companies, market, register
from firmframe.operators.contact_book import build_contact_list
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import TABLES
from firmframe.sources.folders import Location, replace_table
from firmframe.sources.merge_table import MergeTable
from firmframe.sources.result_csv import csv_writer
from firmframe.sources.workspace import materialize, scratch_tables


class CompanyMaster:
    """The latest cleaned record of each company, and a quarantine of rows without a valid tax ID.

    Merges are idempotent and order-independent, so an interrupted load can simply be rerun.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.companies = MergeTable(
            spark,
            f"{base_dir}/companies",
            companies.MASTER_SCHEMA,
            companies.combine_master_rows,
            key="pib",
        )
        self.quarantine = MergeTable(
            spark,
            f"{base_dir}/quarantine",
            TABLES["result_rows"],
            lambda df: df.distinct(),
        )

    def merge(self, results: DataFrame) -> None:
        """Upsert valid company records and quarantine invalid rows unmodified."""
        self.quarantine.merge(results.filter(~is_valid_pib(repair_pib(results.pib))))
        self.companies.merge(
            companies.to_master_rows(companies.get_valid_company_records(results))
        )


def publish_history(records: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the history table, which holds every version of each company's record."""
    return replace_table(companies.build_company_history(records), path)


def publish_typed_companies(
    records: DataFrame, codes: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``companies`` and ``unreadable`` tables in ``output_dir`` and return ``companies``."""
    typed_companies = materialize(market.build_typed_companies(records, codes))
    replace_table(
        market.get_unparseable_values(typed_companies), f"{output_dir}/unreadable"
    )
    return replace_table(
        typed_companies.select(*market.TYPED_COLUMNS), f"{output_dir}/companies"
    )


def publish_profile_register(
    captures: DataFrame,
    keys: DataFrame,
    output_dir: str,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the ``register`` and ``without_pib`` tables in ``output_dir`` and return ``register``."""
    with scratch_tables():
        profiles = materialize(register.extract_profiles_with_pib(captures, rules))
        replace_table(
            register.get_pages_without_pib(profiles), f"{output_dir}/without_pib"
        )
        return replace_table(
            register.build_register(profiles, keys), f"{output_dir}/register"
        )


def export_contact_list(records: DataFrame, path: str) -> None:
    """Overwrite the CSV at ``path`` with the companies that have contact details."""
    contacts = build_contact_list(
        companies.get_latest_records(records, "naziv", "grad", "email", "telefon")
    )
    Location(records.sparkSession, path).replace(csv_writer(contacts).save)
