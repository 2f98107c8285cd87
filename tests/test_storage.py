from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from firmframe.jobs.loading import open_page_store
from firmframe.sources import raw_files
from firmframe.sources.folders import Location
from firmframe.sources.merge_table import MergeTable
from firmframe.sources.tables import read_pages
from firmframe.sources.workspace import (
    materialize,
    release,
    scratch_tables,
    get_shared_folder,
)
from tests.support import captures, create_df, make_profile_capture, collect_rows

COUNTS_SCHEMA = "key string, n long"


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def test_merge_table_compacts_changes_and_skips_duplicate_loads(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, max_changes=2)
    assert collect_rows(table.read()) == []
    for load_id in range(5):
        counts_df = create_df(
            spark, COUNTS_SCHEMA, [("all", 1), (f"k{load_id % 2}", 1)]
        )
        assert table.merge(counts_df, load_id)
        assert not table.merge(counts_df, load_id)
        assert collect_rows(table.read())[0] == ("all", load_id + 1)
    assert collect_rows(table.read()) == [("all", 5), ("k0", 3), ("k1", 2)]
    superseded = [Path(folder).name[9:] for folder in table.superseded()]
    assert superseded == ["0-full", "1-changes", "2-changes"]


def test_small_merge_writes_only_incremental_rows(spark, tmp_path):
    store = open_page_store(spark, str(tmp_path))
    captures_df = captures(
        spark, *(make_profile_capture(n % 100, f"version {n}") for n in range(102))
    )
    store.merge(captures_df.filter("page_id <= 100"))
    store.merge(captures_df.filter("page_id > 100"))
    assert [
        spark.read.parquet(str(folder)).count() for folder in sorted(tmp_path.iterdir())
    ] == [100, 2]
    assert collect_rows(store.read(), "page_id") == [(n,) for n in range(3, 103)]


def test_release_deletes_only_tables_materialized_by_the_library(spark, tmp_path):
    def exists(df):
        return Location(spark, df.inputFiles()[0]).exists()

    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    with scratch_tables() as retain:
        scratch_df = materialize(source_df)
        retained_df = retain(materialize(source_df))
    release(source_df, retained_df.limit(1))
    assert list(map(exists, (source_df, scratch_df, retained_df))) == [
        True,
        False,
        True,
    ]
    release(retained_df)
    assert not exists(retained_df)


def test_missing_final_url_column_defaults_to_url(spark, tmp_path):
    create_df(spark, "pages", [(1, "u", "<p>")]).write.parquet(f"{tmp_path}/pages")
    assert collect_rows(read_pages(spark, f"{tmp_path}/pages"), "url", "final_url") == [
        ("u", "u")
    ]


def test_raw_file_readers_match_table_schemas(spark, tmp_path):
    (tmp_path / "a").write_bytes("ž\r\n".encode())
    (tmp_path / "b").write_bytes(b"\xff")
    uploads_df = raw_files.read_key_uploads(spark, str(tmp_path))
    results_df = raw_files.read_result_files(spark, str(tmp_path))
    assert uploads_df.dtypes == create_df(spark, "key_uploads", []).dtypes
    assert results_df.dtypes == create_df(spark, "result_files", []).dtypes
    assert collect_rows(uploads_df, "content") == [("ž\r\n".encode(),), (b"\xff",)]
    assert collect_rows(results_df, "content") == [(None,), ("ž\r\n",)]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(mock_spark).startswith("hdfs:///shared/")
