"""Ingestion jobs that load raw key files, result files and page captures into tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from firmframe.operators import extraction, keys, result_files
from firmframe.operators.pages import get_latest_captures, landing_url
from firmframe.operators.salvage import salvage_records
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import TABLES
from firmframe.sources.folders import replace_table
from firmframe.sources.merge_table import MergeTable
from firmframe.sources.workspace import cached

log = logging.getLogger(__name__)


def load_key_files(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``keys`` and ``rejected`` tables to ``output_dir`` and return ``keys``."""
    decoded = keys.decode_uploads(uploads)
    replace_table(keys.get_rejected_uploads(decoded), f"{output_dir}/rejected")
    return replace_table(keys.extract_upload_keys(decoded), f"{output_dir}/keys")


def load_result_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``records`` and ``rejected`` tables to ``output_dir`` and return ``records``."""
    with cached(result_files.parse_result_files(files)) as parsed:
        replace_table(result_files.get_rejected_files(parsed), f"{output_dir}/rejected")
        return replace_table(
            result_files.explode_file_records(parsed), f"{output_dir}/records"
        )


def salvage_result_files(files: DataFrame, output_path: str) -> DataFrame:
    """Write and return the records that can be recovered from rejected result files."""
    rejected = result_files.get_rejected_files(result_files.parse_result_files(files))
    return replace_table(salvage_records(rejected), output_path)


def extract_profiles(
    captures: DataFrame, output_path: str, rules: SiteRules = DEFAULT_RULES
) -> tuple[DataFrame, int]:
    """Write one record per capture with HTML; return the table and the count of captures without HTML."""
    observation = Observation()
    records = extraction.extract_profiles(captures, rules)
    observed = records.observe(observation, count_if("failed").alias("n_failed"))
    profiles = replace_table(
        observed.filter(~col("failed")).drop("failed"), output_path
    )
    n_failed = observation.get["n_failed"]
    log.info(
        "Extracted profiles to %s; %d captures failed to load", output_path, n_failed
    )
    return profiles, n_failed


def open_page_store(spark: SparkSession, path: str) -> MergeTable:
    """Open the table of the latest capture per URL, which can be used in place of the full history."""

    def deduplicate_captures(captures: DataFrame) -> DataFrame:
        with_final_url = captures.withColumn("final_url", landing_url())
        return get_latest_captures(with_final_url).select(*captures.columns)

    return MergeTable(
        spark, path, TABLES["page_captures"], deduplicate_captures, key="url"
    )
