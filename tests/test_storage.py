"""Test versioned output folders, GeoJSON files and staging."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tallymap import filesystem, staging
from tallymap.functions.geometry import GEOMETRY_TYPE
from tallymap.sinks import versioned
from tallymap.sinks.versioned import VersionedTable, read_current

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, out):
    return VersionedTable(spark, out, SCHEMA, ["key"])


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_replace_affects_only_the_given_keys(spark, table):
    assert read_sorted_rows(table) == []
    table.replace(
        spark.createDataFrame(
            [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], SCHEMA
        )
    )
    previous_df = table.read()
    keys_df = spark.createDataFrame([(1,), (3,), (None,)], "key int")
    table.replace(spark.createDataFrame([(1, "x"), (None, "y")], SCHEMA), keys_df)
    assert read_sorted_rows(table) == [(1, "x"), (2, "c"), (None, "y")]
    assert sorted(
        read_current(spark, table.folder).collect(), key=repr
    ) == read_sorted_rows(table)
    assert previous_df.count() == 5


def test_uncommitted_write_is_invisible_and_no_files_are_deleted(
    spark, table, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    table.replace(spark.createDataFrame([(1, "old")], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", fail_commit)
        table.overwrite(spark.createDataFrame([(1, "half")], SCHEMA))
    assert (read_sorted_rows(table), table.superseded()) == ([(1, "old")], [])
    table.overwrite(spark.createDataFrame([(2, "new")], SCHEMA))
    assert read_sorted_rows(table) == [(2, "new")]
    stale_paths = list(map(Path, table.superseded()))
    assert [path.parent.name for path in stale_paths] == [
        "done",
        "rows",
        "rows",
    ] and all(map(Path.exists, stale_paths))


def test_version_compaction_preserves_rows_and_batch_ids(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LIVE_VERSIONS", 2)
    for batch_id in range(4):
        table.replace(
            spark.createDataFrame([(batch_id % 3, str(batch_id))], SCHEMA),
            batch_id=batch_id,
        )
    assert read_sorted_rows(table) == [(0, "3"), (1, "1"), (2, "2")]
    assert table.superseded()
    assert table.has_batch(3) and not table.has_batch(4)


def test_read_current_raises_for_missing_table(spark, out):
    with pytest.raises(FileNotFoundError):
        read_current(spark, out)


@pytest.fixture
def features(spark):
    """Return features and keys for three collections: 300 features for key 0, 3 for key 1 and none for key 2."""
    df = spark.range(303).select(
        (col("id") >= 300).cast("int").alias("key"), (col("id") * 7 % 303).alias("rank")
    )
    return df.withColumn("geom", lit(None).cast(GEOMETRY_TYPE)), spark.createDataFrame(
        [(0,), (1,), (2,)], "key int"
    )


def test_interrupted_file_replacement_preserves_original(tmp_path):
    path = tmp_path / "summary.csv"
    path.write_text("old")
    with pytest.raises(InterruptedError), filesystem.replacing(str(path)) as temp_file:
        temp_file.write(b"half")
        raise InterruptedError
    assert path.read_text() == "old"


def test_staging_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = staging.stage(spark.range(3))
    with staging.staging_scope(spark):
        (scoped_df,) = staging.run_concurrently(
            spark, lambda: staging.stage(spark.range(2))
        )
        files = scoped_df.inputFiles()
        assert all(
            staging.shared_folder(spark).removeprefix("file:") in file for file in files
        )
    assert not any(filesystem.exists(spark, file) for file in files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        staging.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(make_cluster_session({}))
