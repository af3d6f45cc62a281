"""Streaming aggregations in which later snapshots supersede earlier totals.

A state store would retain superseded totals indefinitely, so state is kept in the stored table instead: each batch
is merged into the affected rows, and superseded rows are dropped. The table records its last committed batch,
so replaying a batch after a restart does not double-count it.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    max_by,
    min_by,
)
from pyspark.sql.streaming import DataStreamWriter

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS
from tallymap.operators.reshape import union_by_name, sum_by
from tallymap.plans.precincts.tallies import VOTE_COUNT_COLUMNS, ballot_counts
from tallymap.sinks.versioned import VersionedTable
from tallymap.staging import stage
from tallymap.streaming.batches import for_each_batch

_DAY_KEYS = [*COUNTY_KEYS, "vote_date"]


def _merge_batch(
    table: VersionedTable,
    lines: DataFrame,
    batch_id: int,
    counts: Sequence[str],
    keep: Sequence[Callable[[str], Column]],
) -> None:
    """Add ``lines`` to the table's ``counts`` columns, retaining only the snapshots ``keep`` selects per table key."""
    if table.has_batch(batch_id):
        return
    existing = table.read()
    batch_keys = lines.select(*table.keys).distinct()
    combined = union_by_name(
        existing.join(batch_keys, list(table.keys), "left_semi"),
        lines.select(*existing.columns),
    )
    snapshot_ids = array_distinct(array(*[agg_func("snapshot") for agg_func in keep]))
    retained_snapshots = stage(
        combined.groupBy(*table.keys).agg(explode(snapshot_ids).alias("snapshot"))
    )
    totals = sum_by(
        combined, existing.drop(*counts).columns, counts, keep_null_keys=True
    )
    table.replace(
        totals.join(retained_snapshots, retained_snapshots.columns, "left_semi"),
        retained_snapshots,
        batch_id,
    )


def _votes_table(spark: SparkSession, out: str) -> VersionedTable:
    counts_ddl = ", ".join(f"{name} bigint" for name in VOTE_COUNT_COLUMNS)
    return VersionedTable(
        spark,
        f"{out}/votes",
        f"county_id bigint, precinct string, snapshot int, {counts_ddl}",
        COUNTY_KEYS,
    )


def track_current_votes(ballots: DataFrame, out: str) -> DataStreamWriter:
    """Maintain each precinct's vote totals for its county's latest snapshot."""
    table = _votes_table(ballots.sparkSession, out)
    sum_by_precinct = partial(
        sum_by,
        keys=[*DELIVERY_KEYS, "precinct"],
        values=VOTE_COUNT_COLUMNS,
        keep_null_keys=True,
    )
    update_votes = partial(_merge_batch, table, counts=VOTE_COUNT_COLUMNS, keep=[F.max])
    return for_each_batch(
        ballot_counts(ballots), out, update_votes, condense=sum_by_precinct
    )


def read_current_votes(spark: SparkSession, out: str) -> DataFrame:
    """Read the precinct vote totals maintained by :func:`track_current_votes`."""
    # Rows with a null precinct are stored too, because they may be the only evidence of a county's newer snapshot.
    return _votes_table(spark, out).read().filter(col("precinct").isNotNull())


def daily_votes_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table maintained by :func:`track_daily_votes`, with one row per county and voting day."""
    schema = (
        "county_id bigint, vote_date date, first_snapshot int, last_snapshot int, "
        "first_votes bigint, votes bigint, sites_reporting bigint"
    )
    return VersionedTable(spark, f"{out}/days", schema, _DAY_KEYS)


def track_daily_votes(site_votes: DataFrame, out: str) -> DataStreamWriter:
    """Maintain each day's in-person vote totals from its earliest and latest snapshots."""
    spark = site_votes.sparkSession
    schema = (
        "county_id bigint, vote_date date, snapshot int, site_name string, votes bigint"
    )
    site_days_table = VersionedTable(spark, f"{out}/site_days", schema, _DAY_KEYS)

    def update_daily_votes(lines: DataFrame, batch_id: int) -> None:
        _merge_batch(site_days_table, lines, batch_id, ["votes"], [F.min, F.max])
        batch_keys = lines.select(*_DAY_KEYS).distinct()
        daily_votes = (
            site_days_table.read()
            .join(batch_keys, _DAY_KEYS, "left_semi")
            .groupBy(*_DAY_KEYS, "snapshot")
            .agg(F.sum("votes").alias("votes"), count("*").alias("sites"))
            .groupBy(*_DAY_KEYS)
            .agg(
                F.min("snapshot").alias("first_snapshot"),
                F.max("snapshot").alias("last_snapshot"),
                min_by("votes", "snapshot").alias("first_votes"),
                max_by("votes", "snapshot").alias("votes"),
                max_by("sites", "snapshot").alias("sites_reporting"),
            )
        )
        daily_votes_table(spark, out).replace(daily_votes, batch_keys)

    sum_by_site_day = partial(
        sum_by, keys=[*_DAY_KEYS, "snapshot", "site_name"], values=["votes"]
    )
    return for_each_batch(site_votes, out, update_daily_votes, condense=sum_by_site_day)
