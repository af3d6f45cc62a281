"""Current-state tables holding each county's latest data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    col,
    collect_list,
    count,
    get,
    max_by,
    reverse,
    row_number,
    sort_array,
    transform,
    when,
)

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS
from tallymap.functions.numbers import zero_if_null
from tallymap.operators.joins import enrich
from tallymap.operators.reshape import union_by_name
from tallymap.plans.precincts.tallies import precinct_tallies
from tallymap.plans.precincts.turnout import turnout_by_precinct
from tallymap.sinks.versioned import VersionedTable
from tallymap.staging import stage

CELL_KEYS = [*COUNTY_KEYS, "area_key", "voting_type", "return_method", "voter_county"]
# Maximum deliveries per county to merge in one pass over the ballots. Each delivery adds an aggregate column.
DELIVERIES_PER_PASS = 32

_TURNOUT_SCHEMA = "county_id bigint, precinct string, snapshot int, active_voters bigint, total_votes bigint, pctvote double"
_CELL_SCHEMA = (
    "county_id bigint, area_key string, voting_type string, return_method string, voter_county string, "
    "snapshot int, votes bigint, inserted_in int, changed_in int"
)


def _turnout_tables(
    spark: SparkSession, out: str
) -> tuple[VersionedTable, VersionedTable]:
    return (
        VersionedTable(
            spark,
            f"{out}/turnout",
            _TURNOUT_SCHEMA,
            DELIVERY_KEYS,
            partition_by=["snapshot"],
        ),
        VersionedTable(
            spark,
            f"{out}/versions",
            "county_id bigint, snapshot int, file_name string",
            DELIVERY_KEYS,
        ),
    )


def publish_turnout(
    registration: DataFrame, ballots: DataFrame, deliveries: DataFrame, out: str
) -> None:
    """Write the precinct turnout of each listed delivery as a version of its county's data.

    A version is committed to ``<out>/versions`` only after its rows are fully written. A delivery that is rejected
    or has no valid precincts produces no version. Republishing a delivery replaces or removes only its own version.
    """
    turnout_table, versions_table = _turnout_tables(deliveries.sparkSession, out)
    turnout = turnout_by_precinct(
        precinct_tallies(registration, ballots).join(
            deliveries, DELIVERY_KEYS, "left_semi"
        ),
        out,
    )
    turnout_table.replace(
        turnout.sortWithinPartitions("snapshot", *COUNTY_KEYS), deliveries
    )
    versions_table.replace(
        deliveries.join(turnout.select(*DELIVERY_KEYS).distinct(), DELIVERY_KEYS),
        deliveries,
    )


def read_current_turnout(spark: SparkSession, out: str) -> DataFrame:
    """Read all rows of each county's latest committed snapshot, with the county's version count as ``versions``."""
    turnout, versions = (table.read() for table in _turnout_tables(spark, out))
    latest_versions = versions.groupBy(*COUNTY_KEYS).agg(
        F.max("snapshot").alias("snapshot"),
        max_by("file_name", "snapshot").alias("file_name"),
        count("*").alias("versions"),
    )
    return turnout.join(latest_versions, DELIVERY_KEYS).select(
        *turnout.columns, "file_name", "versions"
    )


def merge_ballots(
    ballots: DataFrame, out: str, deliveries_per_pass: int = DELIVERIES_PER_PASS
) -> DataFrame:
    """Merge deliveries into the table of current ballot cells at ``out``, and return that table.

    Each delivery is a full snapshot of its county, so it can insert, update and delete cells. ``inserted_in`` and
    ``changed_in`` are the snapshots in which a cell was last inserted and its votes last changed. Deliveries at or
    before a county's stored snapshot are ignored, and counties without a newer delivery are not rewritten.
    """
    table = VersionedTable(ballots.sparkSession, out, _CELL_SCHEMA, COUNTY_KEYS)
    high_water_marks = (
        table.read().groupBy(*COUNTY_KEYS).agg(F.max("snapshot").alias("applied"))
    )
    position = (
        row_number().over(Window.partitionBy(*COUNTY_KEYS).orderBy("snapshot")) - 1
    )
    pending_deliveries = stage(
        enrich(ballots.select(*DELIVERY_KEYS).distinct(), high_water_marks, COUNTY_KEYS)
        .filter("applied IS NULL OR snapshot > applied")
        .select(*DELIVERY_KEYS, position.alias("position"))
    )
    max_pending = pending_deliveries.agg(zero_if_null(F.max("position") + 1)).first()[0]
    for batch_start in range(0, max_pending, deliveries_per_pass):
        positions = range(
            batch_start, min(batch_start + deliveries_per_pass, max_pending)
        )
        deliveries = pending_deliveries.filter(col("position").isin(*positions))
        table.replace(
            _merge_cells(table.read(), ballots, deliveries, positions), deliveries
        )
    return table.read()


def _merge_cells(
    stored_cells: DataFrame, ballots: DataFrame, deliveries: DataFrame, positions: range
) -> DataFrame:
    """Apply ``deliveries`` to the cells, combining per-delivery votes and stored rows in a single aggregation."""
    existing_cells = stored_cells.join(
        deliveries, COUNTY_KEYS, "left_semi"
    ).withColumnRenamed("votes", "stored_votes")
    votes_by_delivery = [
        F.sum(when(col("position") == position, zero_if_null("votes")))
        for position in positions
    ]
    cells = (
        union_by_name(ballots.join(deliveries, DELIVERY_KEYS), existing_cells)
        .groupBy(*CELL_KEYS)
        .agg(
            array(*votes_by_delivery).alias("trail"),
            *[
                F.max(name).alias(name)
                for name in ("stored_votes", "inserted_in", "changed_in")
            ],
        )
    )
    snapshots_desc = sort_array(collect_list("snapshot"), asc=False).alias("snapshots")
    snapshots = col("snapshots")
    vote_history = col("trail")
    latest_votes = col("trail")[0]

    def find_streak_start(
        predicate: Callable[[Column], Column], stored_start_col: str
    ) -> Column:
        """Return the earliest snapshot since which the cell's votes have continuously satisfied ``predicate``."""
        first_mismatch = array_position(transform(vote_history, predicate), False).cast(
            "int"
        )
        return (
            when(first_mismatch > 0, get(snapshots, first_mismatch - 2))
            .when(predicate(col("stored_votes")), col(stored_start_col))
            .otherwise(array_min(snapshots))
        )

    return (
        cells.join(deliveries.groupBy(*COUNTY_KEYS).agg(snapshots_desc), COUNTY_KEYS)
        .withColumn("trail", reverse(F.slice(vote_history, 1, array_size(snapshots))))
        .filter(latest_votes.isNotNull())
        .select(
            *CELL_KEYS,
            snapshots[0].alias("snapshot"),
            latest_votes.alias("votes"),
            find_streak_start(lambda votes: votes.isNotNull(), "inserted_in").alias(
                "inserted_in"
            ),
            find_streak_start(
                lambda votes: votes.eqNullSafe(latest_votes), "changed_in"
            ).alias("changed_in"),
        )
    )
