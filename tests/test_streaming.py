"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallymap.sinks.versioned import VersionedTable
from tallymap.sources.binary_files import stream_county_files
from tallymap.streaming import queries, sql
from tallymap.streaming.batches import for_each_batch, run_available_now

STREAMING_QUERIES = {
    queries.stream_current_precinct_votes: sql.CURRENT_VOTES,
    queries.stream_precinct_turnout: sql.TURNOUT_WITH_STATUS,
    queries.stream_drift_warnings: sql.DELIVERY_DRIFT,
    queries.stream_daily_site_votes: sql.DAILY_SITE_VOTES,
}


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def write_backdated_file(folder, table_name, batch_index, table):
    """Add a Parquet file to a table, backdated 60 days per batch to simulate a copy that preserves its mtime."""
    Path(folder, f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{folder}/{table_name}.parquet/{batch_index}.parquet")
    backdate(
        f"{folder}/{table_name}.parquet/{batch_index}.parquet", days=60 * batch_index
    )


def fail_after_first_write(monkeypatch):
    """Make a micro-batch fail after writing to a table, so that Spark replays it."""
    original_replace = VersionedTable.replace

    def replace_and_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(VersionedTable, "replace", replace_and_fail)


def test_file_stream_ingests_backdated_files(spark, tmp_path, out):
    folder = tmp_path / "files" / "county_id=1"
    ingested_rows = []
    folder.mkdir(parents=True)
    for days in (0, 60):
        (folder / f"{days}.zip").write_bytes(b"bytes")
        backdate(folder / f"{days}.zip", days)
        files_df = stream_county_files(spark, str(folder.parent))
        run_available_now(
            for_each_batch(
                files_df,
                out,
                lambda batch_df, _: ingested_rows.extend(batch_df.collect()),
            )
        )
    assert [row.file_name for row in ingested_rows] == ["0.zip", "60.zip"]
