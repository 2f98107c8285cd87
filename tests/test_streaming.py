"""Check that streaming jobs match batch results despite out-of-order data, restarts and a replay."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmframe.plans import results_sql, streams_sql
from firmframe.sources.tables import read_table, stream_table
from firmframe.streaming.captures import CaptureHealth, CurrentProfiles
from firmframe.streaming.keys import IncrementalEnrichment, KeyCaptureDelay, KeyRegister
from firmframe.streaming.results import ResultCleaner, RunSessions
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture
def run_with_restarts(spark, data_dir, tmp_path):
    """Run a job on three random batches, restarting it between the second's write and commit."""
    input_dir = tmp_path / "inbox"

    def write_input_part(name, part_index):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[part_index::3]),
            table_dir / f"{part_index}.parquet",
        )

    def run(job_factory, *table_names):
        def read_streams():
            return [
                stream_table(spark, str(input_dir), name, batch_bytes=1)
                for name in table_names
            ]

        for name in table_names:
            write_input_part(name, 0)
            write_input_part(name, 1)
        job = job_factory(f"{tmp_path}/job")
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the commit")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            job.catch_up(*read_streams())
        assert not job.read().isEmpty()

        for name in table_names:
            write_input_part(name, 2)
        for _ in range(2):
            job = job_factory(f"{tmp_path}/job")
            job.catch_up(*read_streams())
        return job

    return run


def test_incremental_enrichment(spark, data_dir, run_with_restarts):
    captures_df = read_table(spark, data_dir, "page_captures")
    job = run_with_restarts(
        lambda folder: IncrementalEnrichment(captures_df, folder), "key_lines"
    )
    assert_matches_sql(job.read(), data_dir, streams_sql.ENRICH_INCREMENTAL)


def test_key_register(spark, data_dir, run_with_restarts):
    job = run_with_restarts(lambda folder: KeyRegister(spark, folder), "key_lines")
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_NEW_KEYS)
    assert collect_rows(job.work_list.read()) == collect_rows(job.read(), "pib")


def test_key_capture_delay(spark, data_dir, run_with_restarts):
    job = run_with_restarts(
        lambda folder: KeyCaptureDelay(spark, folder), "key_lines", "page_captures"
    )
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_KEY_CAPTURE_DELAY)


def test_current_profiles(spark, data_dir, run_with_restarts):
    job = run_with_restarts(
        lambda folder: CurrentProfiles(spark, folder), "page_captures"
    )
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_CURRENT_PROFILES)


def test_capture_health(spark, data_dir, run_with_restarts):
    job = run_with_restarts(
        lambda folder: CaptureHealth(spark, folder), "page_captures"
    )
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_CAPTURE_HEALTH)


def test_result_cleaner(spark, data_dir, run_with_restarts):
    job = run_with_restarts(lambda folder: ResultCleaner(spark, folder), "result_rows")
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_CLEAN_RESULTS)
    assert_matches_sql(job.audit.read(), data_dir, results_sql.AUDIT_RESULTS)


def test_run_sessions(spark, data_dir, run_with_restarts):
    job = run_with_restarts(lambda folder: RunSessions(spark, folder), "result_rows")
    assert_matches_sql(job.read(), data_dir, streams_sql.STREAM_RUN_SESSIONS)
