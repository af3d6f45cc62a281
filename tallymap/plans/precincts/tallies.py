"""Combined registration and ballot aggregates, the input to nearly every precinct job.

The two extracts are unioned and aggregated together rather than joined. This needs a single shuffle of partial
sums, preserves unmatched rows from both sides, and tolerates data skew by precinct or county.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tallymap.election import CHANNELS, COUNTY_KEYS, DELIVERY_KEYS, TURNOUT_LIMIT
from tallymap.functions.numbers import percent, total
from tallymap.functions.text import first_matching_label, normalize_key
from tallymap.operators.reshape import union_by_name, sum_by
from tallymap.operators.sequences import summarize_latest

VOTE_COUNT_COLUMNS = ["total_votes", *CHANNELS]
COUNT_COLUMNS = [
    "registration_rows",
    "ballot_lines",
    "active_voters",
    *VOTE_COUNT_COLUMNS,
]
KEPT = "kept"


def precinct() -> Column:
    """Return the normalized ``area_key`` as the ``precinct`` column."""
    return normalize_key("area_key").alias("precinct")


def vote_measures() -> dict[str, Column]:
    """Map each of :data:`VOTE_COUNT_COLUMNS` to the condition that selects its ballot rows. Channels may overlap."""
    return {
        "total_votes": lit(True),
        **{name: col(column) == value for name, (column, value) in CHANNELS.items()},
    }


def ballot_counts(
    ballots: DataFrame, delivery: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Return each ballot row's contribution to its precinct's counts."""
    return ballots.select(
        *delivery,
        precinct(),
        xxhash64("area_key").alias("spelling"),
        lit(1).alias("ballot_lines"),
        *[
            when(condition, col("votes")).alias(name)
            for name, condition in vote_measures().items()
        ],
    )


def line_counts(
    registration: DataFrame, ballots: DataFrame, delivery: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Union both extracts as per-row contributions to :data:`COUNT_COLUMNS`. Supports streaming DataFrames."""
    voter_counts = registration.select(
        *delivery, precinct(), lit(1).alias("registration_rows"), "active_voters"
    )
    return union_by_name(voter_counts, ballot_counts(ballots, delivery))


def reject_rules() -> dict[str, Column]:
    """Return the conditions that exclude a tally from turnout, keyed by reason in priority order."""
    return {
        "null_key": col("precinct").isNull(),
        "no_registration": col("registration_rows") == 0,
        "zero_denominator": col("active_voters") == 0,
        "over_limit": col("pctvote") > TURNOUT_LIMIT,
    }


def with_turnout(counts: DataFrame) -> DataFrame:
    """Add ``pctvote``: votes as a percentage of active voters, or null if there are no active voters."""
    return counts.withColumn("pctvote", percent("total_votes", "active_voters"))


def precinct_tallies(
    registration: DataFrame, ballots: DataFrame, delivery: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Compute :data:`COUNT_COLUMNS`, ``pctvote``, ``status`` and ``ambiguous`` per delivery and precinct.

    No rows are dropped: null keys are grouped under a null precinct, and ``status`` is ``kept`` or the
    rejection reason. A precinct is ambiguous if it has multiple registration rows or multiple key spellings
    in the ballots. Spellings are compared by 64-bit hash to keep the aggregation buffer fixed-width.
    """
    is_ambiguous = (total("registration_rows") > 1) | ~F.min("spelling").eqNullSafe(
        F.max("spelling")
    )
    totals = (
        line_counts(registration, ballots, delivery)
        .groupBy(*delivery, "precinct")
        .agg(
            *[total(name).alias(name) for name in COUNT_COLUMNS],
            is_ambiguous.alias("ambiguous"),
        )
    )
    return with_turnout(totals).withColumns(
        {
            "status": first_matching_label(reject_rules(), KEPT),
            "ambiguous": col("ambiguous") & col("precinct").isNotNull(),
        }
    )


def kept(tallies: DataFrame) -> DataFrame:
    """Filter to the precincts with a valid turnout."""
    return tallies.filter(col("status") == KEPT)


def compute_delivery_totals(
    registration: DataFrame, ballots: DataFrame, delivery: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Sum :data:`COUNT_COLUMNS` per delivery over all raw rows, including those excluded from precinct metrics."""
    return sum_by(line_counts(registration, ballots, delivery), delivery, COUNT_COLUMNS)


def precinct_votes(ballots: DataFrame) -> DataFrame:
    """Sum :data:`VOTE_COUNT_COLUMNS` per delivery and precinct, for jobs that do not need registration data."""
    return sum_by(
        ballot_counts(ballots), [*DELIVERY_KEYS, "precinct"], VOTE_COUNT_COLUMNS
    )


def current(summarize: Callable[..., DataFrame], *extracts: DataFrame) -> DataFrame:
    """Summarize ``extracts`` for each county's latest snapshot, as determined by the last extract passed."""
    return summarize_latest(summarize, extracts, COUNTY_KEYS, "snapshot")


def current_precincts(registration: DataFrame, ballots: DataFrame) -> DataFrame:
    """Return the valid precinct tallies for each county's latest ballot snapshot."""
    return kept(current(precinct_tallies, registration, ballots))
