"""Precinct and county turnout, computed from long-format extracts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from tallymap.election import DELIVERY_KEYS, LABELLED_CHANNELS
from tallymap.functions.numbers import (
    percent,
    round_scaled,
    format_percent_label,
    total,
)
from tallymap.operators.joins import reconcile
from tallymap.operators.quality import find_unmatched_rows
from tallymap.operators.reshape import pivot_measures, sum_by
from tallymap.plans.precincts.tallies import (
    VOTE_COUNT_COLUMNS,
    kept,
    precinct,
    vote_measures,
    with_turnout,
)
from tallymap.sinks.versioned import publish
from tallymap.staging import stage

TURNOUT_COLUMNS = ["active_voters", *VOTE_COUNT_COLUMNS, "pctvote"]


def ballots_by_key(ballots: DataFrame) -> DataFrame:
    """Pivot ballots to one row per delivery and raw ``area_key``, with total and per-channel votes."""
    return pivot_measures(
        ballots, [*DELIVERY_KEYS, "area_key"], "votes", vote_measures()
    )


def reconcile_extracts(registration: DataFrame, ballots: DataFrame) -> DataFrame:
    """Return each precinct in either extract with its match status and the raw key and count from each side."""

    def aggregate_by_precinct(
        df: DataFrame, key_alias: str, count_col: str, total_alias: str
    ) -> DataFrame:
        return df.groupBy(*DELIVERY_KEYS, precinct()).agg(
            F.min("area_key").alias(key_alias),
            total(count_col).alias(total_alias),
            count("*").alias(f"{key_alias}s"),
        )

    keyed_registration = registration.filter(col("area_key").isNotNull())
    voters = aggregate_by_precinct(
        keyed_registration, "registration_key", "active_voters", "active_voters"
    )
    votes = aggregate_by_precinct(
        sum_by(ballots, [*DELIVERY_KEYS, "area_key"], ["votes"]),
        "ballot_key",
        "votes",
        "total_votes",
    )
    return (
        reconcile(
            voters, votes, [*DELIVERY_KEYS, "precinct"], ("registration", "ballots")
        )
        .fillna(0, ["active_voters", "total_votes"])
        .select(
            *DELIVERY_KEYS,
            "precinct",
            "match_status",
            "registration_key",
            "ballot_key",
            "active_voters",
            "total_votes",
            (greatest("registration_keys", "ballot_keys") > 1).alias("ambiguous"),
        )
    )


def find_rejected_deliveries(
    tallies: DataFrame, delivery: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Find deliveries whose extracts do not join one-to-one, with a count and an example of the ambiguous precincts."""
    return (
        tallies.filter("ambiguous")
        .groupBy(*delivery)
        .agg(
            count("*").alias("ambiguous_precincts"), F.min("precinct").alias("example")
        )
    )


def filter_accepted_tallies(tallies: DataFrame, out: str) -> DataFrame:
    """Filter staged tallies to deliveries with one-to-one keys, and write rejected deliveries to ``<out>/refused``."""
    rejected_deliveries = publish(
        find_rejected_deliveries(tallies),
        f"{out}/refused",
        DELIVERY_KEYS,
        scope=tallies,
    )
    return find_unmatched_rows(tallies, rejected_deliveries, DELIVERY_KEYS)


def turnout_by_precinct(tallies: DataFrame, out: str) -> DataFrame:
    """Return turnout and channel counts for the valid precincts that pass :func:`filter_accepted_tallies`."""
    return kept(filter_accepted_tallies(stage(tallies), out)).select(
        *DELIVERY_KEYS, "precinct", *TURNOUT_COLUMNS
    )


def share_labels(
    rounding: Callable[[Column, int], Column], grouped: bool
) -> dict[str, Column]:
    """Build the label expressions for turnout and the four channel shares."""
    labels = {
        "turnout_label": format_percent_label(
            percent("total_votes", "active_voters", rounding=rounding)
        )
    }
    for channel in LABELLED_CHANNELS:
        labels[f"{channel}_label"] = format_percent_label(
            percent(channel, "total_votes", rounding=rounding), channel, grouped
        )
    return labels


def with_turnout_and_labels(
    totals: DataFrame, delivery: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Add uncapped turnout and display labels to county totals."""
    metrics = with_turnout(totals).select(*delivery, *TURNOUT_COLUMNS)
    return metrics.withColumns(share_labels(round_scaled, grouped=True))
