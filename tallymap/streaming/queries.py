"""Streaming queries that process all available data in a directory of tables, then stop.

Each query writes its tables and checkpoint to ``out``, which defaults to a new shared temporary directory.
Rerunning with the same ``out`` reads only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from tallymap.sources.tables import read_table, stream_table
from tallymap.staging import new_temp_path
from tallymap.streaming import inbox, restated, running_sums
from tallymap.streaming.batches import run_available_now


def _stream_extracts(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [stream_table(spark, tables, name) for name in ("registration", "ballots")]


def stream_current_precinct_votes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each precinct's current votes from a stream of cumulative ballot records."""
    out = out or new_temp_path(spark, "current-votes")
    run_available_now(
        restated.track_current_votes(stream_table(spark, tables, "ballots"), out)
    )
    return restated.read_current_votes(spark, out)


def stream_precinct_turnout(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each precinct's turnout and audit status from independent registration and ballot streams."""
    out = out or new_temp_path(spark, "turnout")
    run_available_now(running_sums.track_turnout(*_stream_extracts(spark, tables), out))
    return running_sums.turnout_table(spark, out).read()


def stream_drift_warnings(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each delivery's drift warnings, recomputed when an earlier delivery arrives late."""
    out = out or new_temp_path(spark, "drift")
    run_available_now(running_sums.track_drift(*_stream_extracts(spark, tables), out))
    return running_sums.drift_table(spark, out).read()


def stream_daily_site_votes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each county's daily in-person votes, as first reported and as last restated."""
    out = out or new_temp_path(spark, "daily-votes")
    run_available_now(
        restated.track_daily_votes(stream_table(spark, tables, "site_votes"), out)
    )
    return restated.daily_votes_table(spark, out).read()
