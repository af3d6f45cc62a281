"""Streaming aggregations whose running totals all stay in the result and are held in Spark's state store.

Each batch writes updated totals for the affected keys rather than increments, so replays are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag
from pyspark.sql.streaming import DataStreamWriter

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS
from tallymap.functions.text import all_matching_labels, first_matching_label
from tallymap.operators.reshape import sum_by
from tallymap.plans.history.drift import CHANGES, drift_rules
from tallymap.plans.precincts.tallies import (
    KEPT,
    line_counts,
    reject_rules,
    with_turnout,
)
from tallymap.sinks.versioned import VersionedTable
from tallymap.streaming.batches import for_each_batch

_DELIVERY_SCHEMA = "county_id bigint, snapshot int"


def turnout_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table maintained by :func:`track_turnout`, with one row per delivery and precinct."""
    schema = f"{_DELIVERY_SCHEMA}, precinct string, active_voters bigint, total_votes bigint, pctvote double, status string"
    return VersionedTable(spark, f"{out}/turnout", schema, [*DELIVERY_KEYS, "precinct"])


def track_turnout(
    registration: DataFrame, ballots: DataFrame, out: str
) -> DataStreamWriter:
    """Maintain each precinct's turnout and status, regardless of which stream's records arrive first.

    The streams are unioned and aggregated rather than joined, so the state is three totals per precinct, not raw rows.
    """
    table = turnout_table(ballots.sparkSession, out)
    totals = sum_by(
        line_counts(registration, ballots),
        table.keys,
        ["registration_rows", "active_voters", "total_votes"],
    )
    turnout = with_turnout(totals).withColumn(
        "status", first_matching_label(reject_rules(), KEPT)
    )
    return for_each_batch(
        turnout, out, lambda updates, _: table.replace(updates), "update"
    )


def drift_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table maintained by :func:`track_drift`, with one row per delivery that has ballots."""
    changes_ddl = ", ".join(f"{name} bigint" for name in CHANGES)
    schema = f"{_DELIVERY_SCHEMA}, previous_snapshot int, {changes_ddl}, warnings array<string>"
    return VersionedTable(spark, f"{out}/drift", schema, COUNTY_KEYS)


def track_drift(
    registration: DataFrame, ballots: DataFrame, out: str
) -> DataStreamWriter:
    """Maintain each delivery's changes and drift warnings, storing its totals in ``<out>/totals``.

    A late-arriving delivery also changes the baseline for the next one, so drift is recomputed for all
    deliveries of any county with new records.
    """
    spark = ballots.sparkSession
    count_cols = ["ballot_lines", *CHANGES.values()]
    totals = sum_by(line_counts(registration, ballots), DELIVERY_KEYS, count_cols)
    totals_table = VersionedTable(spark, f"{out}/totals", totals.schema, DELIVERY_KEYS)
    county_window = Window.partitionBy(*COUNTY_KEYS).orderBy("snapshot")

    def update_drift(updates: DataFrame, _: int) -> None:
        totals_table.replace(updates)
        deltas = (
            totals_table.read()
            .filter(col("ballot_lines") > 0)
            .join(updates, COUNTY_KEYS, "left_semi")
            .withColumn("previous_snapshot", lag("snapshot").over(county_window))
            .withColumns(
                {
                    change: col(count) - lag(count).over(county_window)
                    for change, count in CHANGES.items()
                }
            )
        )
        drift_table(spark, out).replace(
            deltas.withColumn("warnings", all_matching_labels(drift_rules())), updates
        )

    return for_each_batch(totals, out, update_drift, "update")
