"""Precinct trends across consecutive deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS, TURNOUT_LIMIT
from tallymap.functions.text import all_matching_labels, first_matching_label
from tallymap.plans.history.drift import CHANGES, drift_rules


def build_delivery_sequence(extract: DataFrame) -> DataFrame:
    """Return each delivery with its ``position`` within the county and its previous and next snapshots."""
    county_window = Window.partitionBy(*COUNTY_KEYS).orderBy("snapshot")
    return (
        extract.select(*DELIVERY_KEYS)
        .distinct()
        .withColumns(
            {
                "position": row_number().over(county_window),
                "previous_snapshot": lag("snapshot").over(county_window),
                "next_snapshot": lead("snapshot").over(county_window),
            }
        )
    )


def compute_snapshot_changes(
    tallies: DataFrame, delivery_sequence: DataFrame
) -> DataFrame:
    """Compute each precinct's deltas from the previous delivery, with its presence status and drift warnings.

    Each tally is added in its own delivery and subtracted in the next, so the deltas are signed sums.
    """

    def build_contribution(snapshot_col: str, previous_col: str, sign: int) -> Column:
        return struct(
            col(snapshot_col).alias("snapshot"),
            col(previous_col).alias("previous_snapshot"),
            lit(sign).alias("sign"),
        )

    contributions = array(
        build_contribution("snapshot", "previous_snapshot", 1),
        build_contribution("next_snapshot", "snapshot", -1),
    )
    presence = first_matching_label(
        {"new": F.sum("sign") > 0, "gone": F.sum("sign") < 0}, "both"
    )
    return (
        tallies.filter(col("precinct").isNotNull())
        .join(delivery_sequence, DELIVERY_KEYS)
        .select(*COUNTY_KEYS, "precinct", *CHANGES.values(), inline(contributions))
        .dropna(subset=["snapshot", "previous_snapshot"])
        .groupBy(*DELIVERY_KEYS, "precinct", "previous_snapshot")
        .agg(
            presence.alias("presence"),
            *[
                F.sum(col("sign") * col(count_col)).alias(change_col)
                for change_col, count_col in CHANGES.items()
            ],
        )
        .withColumn("warnings", all_matching_labels(drift_rules()))
    )


def find_problem_streaks(tallies: DataFrame, delivery_sequence: DataFrame) -> DataFrame:
    """Find streaks of consecutive deliveries in which a precinct has more votes than its registration allows."""
    has_invalid_turnout = (col("active_voters") == 0) | (col("pctvote") > TURNOUT_LIMIT)
    # Gaps and islands: the delivery position minus the row number is constant within a streak.
    streak_id = col("position") - row_number().over(
        Window.partitionBy(*COUNTY_KEYS, "precinct").orderBy("position")
    )
    return (
        tallies.filter(
            col("precinct").isNotNull() & (col("total_votes") > 0) & has_invalid_turnout
        )
        .join(delivery_sequence, DELIVERY_KEYS)
        .withColumn("streak", streak_id)
        .groupBy(*COUNTY_KEYS, "precinct", "streak")
        .agg(
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
            count("*").alias("streak_length"),
            F.max(col("total_votes") - col("active_voters")).alias("max_excess"),
            bool_or(col("next_snapshot").isNull()).alias("is_open"),
        )
        .drop("streak")
    )
