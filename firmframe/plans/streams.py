"""Queries that read the tables as streams and run each streaming job until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from firmframe.sources.tables import read_table, stream_table
from firmframe.sources.workspace import new_folder_path
from firmframe.streaming.captures import CaptureHealth, CurrentProfiles
from firmframe.streaming.keys import IncrementalEnrichment, KeyCaptureDelay, KeyRegister
from firmframe.streaming.results import ResultCleaner, RunSessions


def enrich_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming key lines in micro-batches, saving one record per line."""
    captures_df = read_table(spark, data_dir, "page_captures")
    job = IncrementalEnrichment(captures_df, new_folder_path(spark, "incremental"))
    return job.catch_up(stream_table(spark, data_dir, "key_lines"))


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry of all keys ever requested."""
    job = KeyRegister(spark, new_folder_path(spark, "key-register"))
    return job.catch_up(stream_table(spark, data_dir, "key_lines"))


def stream_key_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from queueing each key line to its search capture, if within 24 hours."""
    job = KeyCaptureDelay(spark, new_folder_path(spark, "capture-delay"))
    lines_df = stream_table(spark, data_dir, "key_lines")
    return job.catch_up(lines_df, stream_table(spark, data_dir, "page_captures"))


def stream_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extracted record for each profile."""
    job = CurrentProfiles(spark, new_folder_path(spark, "current-profiles"))
    return job.catch_up(stream_table(spark, data_dir, "page_captures"))


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of captures that hit a sign-up wall or failed to load."""
    job = CaptureHealth(spark, new_folder_path(spark, "capture-health"))
    return job.catch_up(stream_table(spark, data_dir, "page_captures"))


def stream_clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each incoming record and route it to the clean output or to quarantine."""
    job = ResultCleaner(spark, new_folder_path(spark, "clean-stream"))
    return job.catch_up(stream_table(spark, data_dir, "result_rows"))


def stream_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's activity to show where it stalled or was restarted."""
    job = RunSessions(spark, new_folder_path(spark, "run-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "result_rows"))
