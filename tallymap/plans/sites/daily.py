"""Daily vote metrics: channel time series, each vote center's peak day, and restated counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS
from tallymap.functions.text import NameRule, first_matching_label
from tallymap.operators.joins import align_on_keys, enrich
from tallymap.operators.ranking import rank_within
from tallymap.operators.reshape import sum_by
from tallymap.plans.precincts.tallies import current
from tallymap.plans.sites.matching import (
    match_in_person_votes,
    aggregate_site_equipment,
)
from tallymap.staging import stage


def votes_by_channel(site_votes: DataFrame) -> DataFrame:
    """Sum votes by channel and day in each county's latest snapshot, with running totals and daily shares."""
    channel = coalesce(
        when(col("site_name").isNotNull(), "In Person"),
        "return_method",
        lit("Unspecified"),
    )
    sum_daily_votes = partial(
        sum_by, keys=[*DELIVERY_KEYS, "channel", "vote_date"], values=["votes"]
    )
    return current(sum_daily_votes, site_votes.withColumn("channel", channel)).select(
        *COUNTY_KEYS,
        "channel",
        "vote_date",
        "votes",
        F.sum("votes")
        .over(Window.partitionBy(*COUNTY_KEYS, "channel").orderBy("vote_date"))
        .alias("running_votes"),
        try_divide(
            "votes", F.sum("votes").over(Window.partitionBy(*COUNTY_KEYS, "vote_date"))
        ).alias("share_of_day"),
    )


def compute_equipment_load(
    site_votes: DataFrame,
    sites: DataFrame,
    allocations: DataFrame,
    rules: Sequence[NameRule],
) -> DataFrame:
    """Find each site's peak day in the latest snapshot, and rank each county's sites by peak votes per device."""
    latest_votes = current(
        lambda df: match_in_person_votes(
            df, sites, rules, [*DELIVERY_KEYS, "vote_date"]
        ),
        site_votes,
    )
    peak_date = min_by("vote_date", struct(-col("votes"), "vote_date"))
    peaks = (
        sum_by(latest_votes, ["site_id", *COUNTY_KEYS, "vote_date"], ["votes"])
        .groupBy("site_id", *COUNTY_KEYS)
        .agg(
            F.sum("votes").alias("votes"),
            count("*").alias("days_reported"),
            peak_date.alias("peak_date"),
            F.max("votes").alias("peak_votes"),
        )
    )
    site_loads = stage(
        enrich(peaks, aggregate_site_equipment(allocations), ["site_id"]).select(
            *peaks.columns,
            try_divide("peak_votes", "devices").alias("peak_per_device"),
            try_divide("peak_votes", "pollbooks").alias("peak_per_pollbook"),
        )
    )
    rank_keys = [*COUNTY_KEYS, "peak_per_device"]
    device_load = col("peak_per_device")
    load_counts = site_loads.filter(device_load.isNotNull()).groupBy(*rank_keys).count()
    ranks = rank_within(
        load_counts, COUNTY_KEYS, [device_load.desc()], "load_rank", weight=col("count")
    )
    return enrich(site_loads, ranks, rank_keys).select(*site_loads.columns, "load_rank")


def find_restatements(site_votes: DataFrame) -> DataFrame:
    """Find the historical daily site counts that each delivery added, corrected or removed.

    A date is historical if it is on or before the latest date reported in the previous delivery.
    """
    daily_votes = stage(
        sum_by(
            site_votes,
            [*DELIVERY_KEYS, "site_name", "vote_date"],
            ["votes"],
            keep_null_keys=True,
        )
    )
    county_window = Window.partitionBy(*COUNTY_KEYS).orderBy("snapshot")
    snapshot_pairs = (
        daily_votes.groupBy(*DELIVERY_KEYS)
        .agg(F.max("vote_date").alias("last_day"))
        .select(
            *DELIVERY_KEYS,
            *[
                lag(name).over(county_window).alias(f"previous_{name}")
                for name in ("snapshot", "last_day")
            ],
        )
    )

    def get_historical_counts(snapshot_col: str, votes_col: str) -> DataFrame:
        counts = daily_votes.withColumnsRenamed(
            {"snapshot": snapshot_col, "votes": votes_col}
        ).join(snapshot_pairs, [*COUNTY_KEYS, snapshot_col])
        historical_counts = counts.filter(
            col("site_name").isNotNull()
            & (col("vote_date") <= col("previous_last_day"))
        )
        return historical_counts.drop("previous_last_day")

    join_keys = [*DELIVERY_KEYS, "site_name", "vote_date", "previous_snapshot"]
    old_votes = col("old_votes")
    new_votes = col("new_votes")
    change_kind = first_matching_label(
        {"added": old_votes.isNull(), "removed": new_votes.isNull()}, "corrected"
    )
    aligned_counts = align_on_keys(
        [
            get_historical_counts("previous_snapshot", "old_votes"),
            get_historical_counts("snapshot", "new_votes"),
        ],
        join_keys,
    )
    return aligned_counts.filter(~old_votes.eqNullSafe(new_votes)).select(
        *join_keys, change_kind.alias("change_kind"), old_votes, new_votes
    )
