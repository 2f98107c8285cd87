"""Queries that train models on the input tables and return per-row predictions."""

from pyspark.sql import DataFrame, SparkSession

from firmframe.jobs import training
from firmframe.learning import rule_induction
from firmframe.operators.cleaning import clean_results
from firmframe.operators.companies import get_valid_company_records, get_latest_records
from firmframe.operators.market import build_typed_companies, with_numeric_columns
from firmframe.sources.tables import read_table
from firmframe.sources.workspace import new_folder_path


def classify_page_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each capture's page type with a classifier trained on manual labels."""
    captures = read_table(spark, data_dir, "page_captures")
    labels = read_table(spark, data_dir, "page_labels")
    return training.classify_page_kind(
        captures, labels, new_folder_path(spark, "page-kind")
    ).predictions


def predict_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its name, for use when the activity code is missing or wrong."""
    typed_companies = _load_typed_companies(spark, data_dir)
    return training.predict_sector(
        typed_companies, new_folder_path(spark, "sector")
    ).predictions


def estimate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's revenue from its employee count, sector and city."""
    typed_companies = _load_typed_companies(spark, data_dir)
    return training.estimate_revenue(
        typed_companies, new_folder_path(spark, "revenue")
    ).predictions


def segment_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six size segments for outreach targeting."""
    latest_records = get_latest_records(
        _load_company_records(spark, data_dir), "prihod", "broj_zaposlenih"
    )
    return training.segment_companies(
        with_numeric_columns(latest_records), new_folder_path(spark, "segments")
    )


def link_unkeyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the matching company for records without a valid tax ID and for held-out records."""
    cleaned_results = clean_results(read_table(spark, data_dir, "result_rows"))
    return training.link_unkeyed_records(
        cleaned_results, new_folder_path(spark, "linkage")
    ).predictions


def learn_extraction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn where each field appears on the pages and flag locations the current rules miss."""
    captures = read_table(spark, data_dir, "page_captures")
    return rule_induction.learn_extraction_rules(
        captures, _load_company_records(spark, data_dir)
    )


def _load_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_company_records(read_table(spark, data_dir, "result_rows"))


def _load_typed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_typed_companies(
        _load_company_records(spark, data_dir),
        read_table(spark, data_dir, "activity_codes"),
    )
