"""Tests for the models: row coverage, held-out error and target leakage within a county."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallymap.operators.regression import predict_out_of_fold
from tallymap.plans.models import clusters, forecast, queries, sql
from tallymap.sinks.versioned import read_current
from tallymap.sources.tables import read_tables


def test_forecast_beats_constant_growth_baseline(spark, sample_tables, out):
    pdf = queries.forecast_final_votes(spark, sample_tables, out).toPandas()
    error = (pdf.predicted_votes - pdf.final_votes).abs().sum()
    baseline_error = (
        (
            pdf.early_votes * pdf.final_votes.sum() / pdf.early_votes.sum()
            - pdf.final_votes
        )
        .abs()
        .sum()
    )
    assert error <= 0.8 * baseline_error
    report = read_current(spark, f"{out}/errors").first()
    assert (report.held_out_error, report.baseline_error) == pytest.approx(
        (error, baseline_error)
    )


def test_demand_model_beats_mean_baseline(spark, sample_tables, out):
    pdf = queries.site_demand_model(spark, sample_tables, out).toPandas()
    error = (pdf.expected_votes - pdf.votes).abs().sum()
    baseline_error = (pdf.votes.mean() - pdf.votes).abs().sum()
    assert error <= 0.9 * baseline_error
    assert read_current(spark, f"{out}/errors").first().improvement == pytest.approx(
        1 - error / baseline_error
    )


def test_later_ballots_do_not_leak_into_same_county_forecast(spark, sample_tables, out):
    registration_df, ballots_df = read_tables(
        spark, sample_tables, "registration", "ballots"
    )
    is_later = (col("county_id") == 1) & (
        col("snapshot") > forecast.LAST_EARLY_SNAPSHOT
    )
    zeroed_df = ballots_df.withColumn(
        "votes", when(is_later, 0).otherwise(col("votes"))
    )
    original_pdf, modified_pdf = (
        forecast.forecast_votes(
            forecast.get_early_and_final_counts(registration_df, df), out
        ).toPandas()
        for df in (ballots_df, zeroed_df)
    )
    merged_pdf = original_pdf.merge(modified_pdf, on=["county_id", "precinct"])
    is_unchanged = np.isclose(
        merged_pdf.predicted_votes_x, merged_pdf.predicted_votes_y
    )
    assert is_unchanged[merged_pdf.county_id == 1].all() and not is_unchanged.all()


def test_regression_fits_linear_target_with_collinear_and_zero_features(spark):
    df = spark.range(200).select((col("id") % 20).alias("group"), col("id").alias("x"))
    x = col("x")
    predicted = predict_out_of_fold(df, [lit(1), x, 2 * x, lit(0)], 3 * x + 7, "group")
    assert df.agg(F.max(F.abs(predicted - 3 * x - 7))).first()[0] < 1e-6


def min_cost_over_restarts(points, n_restarts=40):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_restarts):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in set(distances.argmin(axis=1))
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_points_form_separate_clusters(spark, out, distinct):
    share = greatest(distinct - 1 - col("id"), lit(0)) / 1000
    shares_df = spark.range(500).select(
        *[share.alias(name) for name in clusters.SHARE_COLUMNS]
    )
    assert (
        clusters.cluster_precincts(shares_df, out)
        .select("cluster_no")
        .distinct()
        .count()
        == distinct
    )
