"""Delivery arrival times, latency and point-in-time totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    struct,
)

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS
from tallymap.functions.numbers import total
from tallymap.functions.text import first_matching_label
from tallymap.functions.times import whole_milliseconds
from tallymap.operators.joins import enrich
from tallymap.plans.history.runs import extract_stamps
from tallymap.plans.precincts.tallies import with_turnout
from tallymap.sources.archives import is_archive


def get_latest_arrivals(counties: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each county's most recently received archive, marked ``stale`` if a higher snapshot arrived earlier."""
    latest_archives = (
        deliveries.filter(is_archive())
        .groupBy(*COUNTY_KEYS)
        .agg(
            count("*").alias("archives"),
            F.max(struct("modified_at", "file_name", "snapshot")).alias("newest"),
            F.max("snapshot").alias("highest_snapshot"),
        )
        .select("*", "newest.*")
    )
    status_rules = {
        "no_archive": col("snapshot").isNull(),
        "stale": col("snapshot") < col("highest_snapshot"),
    }
    return (
        enrich(counties, latest_archives, COUNTY_KEYS)
        .fillna({"archives": 0})
        .withColumn("status", first_matching_label(status_rules, "ok"))
        .select(
            *COUNTY_KEYS,
            "status",
            "archives",
            "snapshot",
            "file_name",
            "modified_at",
            "highest_snapshot"
        )
    )


def compute_timeliness(deliveries: DataFrame, ballots: DataFrame) -> DataFrame:
    """Return each delivery's extract time, arrival delay, and whether a higher snapshot arrived before it."""
    higher_snapshots = (
        Window.partitionBy(*COUNTY_KEYS)
        .orderBy(col("snapshot").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = coalesce(
        F.min("modified_at").over(higher_snapshots) < col("modified_at"), lit(False)
    )
    return (
        enrich(
            deliveries.withColumn("out_of_order", is_out_of_order),
            extract_stamps(ballots),
            DELIVERY_KEYS,
        )
        .fillna({"stamp_variants": 0})
        .withColumn(
            "delay_ms", whole_milliseconds(col("modified_at") - col("extract_time"))
        )
        .select(
            *DELIVERY_KEYS,
            "extract_ts",
            "extract_time",
            "stamp_variants",
            "delay_ms",
            "out_of_order"
        )
    )


def totals_by_day(deliveries: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``totals`` as of the end of each day, per county and overall (with a null county).

    Each arrival date is forward-filled to the day before the next arrival, which avoids joining a calendar table.
    """
    arrivals = deliveries.groupBy(
        *COUNTY_KEYS, col("modified_at").cast("date").alias("day")
    ).agg(F.max("snapshot").alias("snapshot"))
    by_day = Window.partitionBy(*COUNTY_KEYS).orderBy("day")
    intervals = arrivals.withColumns(
        {"snapshot": F.max("snapshot").over(by_day), "next": lead("day").over(by_day)}
    )
    last_day = deliveries.agg(F.max("modified_at").cast("date")).scalar()
    daily_totals = (
        enrich(intervals, totals, DELIVERY_KEYS)
        .withColumn("until", coalesce(date_sub("next", 1), last_day))
        .withColumn("as_of", explode(sequence("day", "until")))
    )
    return with_turnout(
        daily_totals.groupingSets(
            [["as_of", *DELIVERY_KEYS], ["as_of"]], "as_of", *DELIVERY_KEYS
        ).agg(
            count("*").alias("reporting_counties"),
            total("active_voters").alias("active_voters"),
            total("total_votes").alias("total_votes"),
        )
    )
