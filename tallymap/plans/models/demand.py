"""Predict vote center demand from allocated equipment and opening days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expm1, greatest, least, lit, log, log1p

from tallymap.election import COUNTY_KEYS, ELEVEN_DAY
from tallymap.functions.text import NameRule
from tallymap.operators.regression import evaluate_predictions, predict_out_of_fold
from tallymap.operators.reshape import sum_by
from tallymap.plans.precincts.tallies import current
from tallymap.plans.sites.matching import (
    match_in_person_votes,
    aggregate_site_equipment,
    site_type,
)
from tallymap.sinks.versioned import publish
from tallymap.staging import stage

# Cap on log-scale predictions, since no count exceeds roughly exp(43).
_MAX_LOG_COUNT = 43.0


def get_equipped_sites(
    site_votes: DataFrame,
    sites: DataFrame,
    allocations: DataFrame,
    rules: Sequence[NameRule],
) -> DataFrame:
    """Return the sites that have allocated devices and a vote count in their county's latest delivery."""
    votes = sum_by(
        current(lambda df: match_in_person_votes(df, sites, rules), site_votes),
        ["site_id"],
        ["votes"],
    )
    equipment = aggregate_site_equipment(allocations).filter(col("devices") > 0)
    return (
        sites.join(votes, "site_id")
        .join(equipment, "site_id")
        .select(
            "site_id",
            *COUNTY_KEYS,
            "devices",
            "votes",
            (site_type() == ELEVEN_DAY).alias("opens_early"),
        )
    )


def expected_votes(sites: DataFrame, output_dir: str) -> DataFrame:
    """Predict votes for each site from :func:`get_equipped_sites`, using a model trained on other counties.

    Devices and opening days have a multiplicative effect on capacity, so the model is linear on a log scale,
    which also reduces the influence of very busy sites. Error metrics for the model and for a baseline that
    always predicts the mean are written to ``<output_dir>/errors``.
    """
    sites = stage(sites)
    features = [lit(1), log("devices"), col("opens_early")]
    log_prediction = predict_out_of_fold(sites, features, log1p("votes"), "county_id")
    prediction = expm1(greatest(least(log_prediction, lit(_MAX_LOG_COUNT)), lit(0.0)))
    demand = sites.withColumn("expected_votes", prediction).drop("opens_early")
    publish(
        evaluate_predictions(
            demand, "votes", "expected_votes", sites.agg(avg("votes")).scalar()
        ),
        f"{output_dir}/errors",
    )
    return demand
