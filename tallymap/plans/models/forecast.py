"""Forecast each precinct's final votes from the data available before election day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, try_divide, when

from tallymap.election import COUNTY_KEYS
from tallymap.functions.numbers import zero_if_null
from tallymap.operators.regression import evaluate_predictions, predict_out_of_fold
from tallymap.plans.precincts.tallies import VOTE_COUNT_COLUMNS, precinct_tallies
from tallymap.sinks.versioned import publish
from tallymap.staging import stage

LAST_EARLY_SNAPSHOT = 5


def get_early_and_final_counts(
    registration: DataFrame,
    ballots: DataFrame,
    last_early_snapshot: int = LAST_EARLY_SNAPSHOT,
) -> DataFrame:
    """Return the precincts with valid counts in both their county's last early delivery and its final delivery.

    ``peak_<count>`` is the maximum of that count through ``last_early_snapshot``. Counts are cumulative, so this
    compensates for rows missing from a single delivery. ``lag`` is the number of snapshots by which the early
    delivery precedes ``last_early_snapshot``.
    """
    snapshot = col("snapshot")
    is_early = snapshot <= last_early_snapshot
    phase_snapshots = ballots.groupBy(*COUNTY_KEYS).agg(
        F.max(when(is_early, snapshot)).alias("early"),
        F.max(when(~is_early, snapshot)).alias("final"),
    )
    count_aggs = [
        F.max(when(snapshot == col(phase), col(column))).alias(f"{phase}_{suffix}")
        for phase in ("early", "final")
        for suffix, column in (("voters", "active_voters"), ("votes", "total_votes"))
    ]
    peak_aggs = [
        zero_if_null(F.max(when(is_early, col(column)))).alias(f"peak_{column}")
        for column in VOTE_COUNT_COLUMNS
    ]
    return (
        precinct_tallies(registration, ballots)
        .filter(col("precinct").isNotNull())
        .join(phase_snapshots, COUNTY_KEYS)
        .groupBy(
            *COUNTY_KEYS, "precinct", (last_early_snapshot - col("early")).alias("lag")
        )
        .agg(*count_aggs, *peak_aggs)
        .filter(
            "early_voters > 0 AND early_votes <= early_voters AND final_voters > 0 AND final_votes <= final_voters"
        )
    )


def forecast_votes(precincts: DataFrame, output_dir: str) -> DataFrame:
    """Predict final votes for each row of :func:`get_early_and_final_counts`, using a model trained on other counties.

    Vote-by-mail precincts cast most of their votes early while in-person precincts do not, so the model is
    linear in the voter count and in each channel's early votes. Error metrics for the model and for a baseline
    that scales all early votes by a single factor are written to ``<output_dir>/errors``.
    """
    precincts = stage(precincts)
    voters = col("early_voters")
    votes = col("early_votes")
    peak = col("peak_total_votes").cast("double")
    features = [
        voters,
        *[col(f"peak_{column}") for column in VOTE_COUNT_COLUMNS],
        peak - votes,
        col("lag") * peak,
    ]
    prediction = predict_out_of_fold(
        precincts, features, col("final_votes"), "county_id", weight=1 / voters
    )
    forecast = precincts.select(
        *COUNTY_KEYS,
        "precinct",
        voters,
        votes,
        "final_votes",
        greatest(least(prediction, voters), votes).alias("predicted_votes"),
    )
    growth_factor = precincts.agg(
        try_divide(F.sum("final_votes"), F.sum("early_votes"))
    ).scalar()
    publish(
        evaluate_predictions(
            forecast, "final_votes", "predicted_votes", votes * growth_factor
        ),
        f"{output_dir}/errors",
    )
    return forecast
