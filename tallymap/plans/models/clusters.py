"""Cluster precincts by their share of votes in each voting channel."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, try_divide

from tallymap.election import COUNTY_KEYS
from tallymap.plans.precincts.tallies import current, precinct_votes
from tallymap.sinks.versioned import publish
from tallymap.staging import run_concurrently, stage

SHARE_COLUMNS = {
    f"{channel}_share": channel
    for channel in ("mail", "drop_box", "drop_off", "in_person")
}
NUM_CLUSTERS = 4
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 5


def compute_channel_shares(ballots: DataFrame) -> DataFrame:
    """Compute the four channel shares for each precinct with votes in its county's latest delivery."""
    counts = current(precinct_votes, ballots)
    shares = [
        try_divide(channel, "total_votes").alias(name)
        for name, channel in SHARE_COLUMNS.items()
    ]
    return counts.filter(col("total_votes") > 0).select(
        *COUNTY_KEYS, "precinct", *shares
    )


def cluster_precincts(
    shares: DataFrame,
    output_dir: str,
    num_clusters: int = NUM_CLUSTERS,
    num_initializations: int = NUM_INITIALIZATIONS,
) -> DataFrame:
    """Fit k-means on all rows and add the cluster assignment as ``cluster_no``.

    Each cluster's size and mean shares are written to ``<output_dir>/clusters``.
    """
    shares = stage(shares)
    if shares.isEmpty():
        assignments = shares.withColumn("cluster_no", lit(0))
    else:
        features = VectorAssembler(
            inputCols=list(SHARE_COLUMNS), outputCol="features"
        ).transform(shares)
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=100,
                tol=1e-5,
                predictionCol="cluster_no",
            )
            for seed in range(num_initializations)
        ]
        models = run_concurrently(
            shares.sparkSession,
            *[partial(estimator.fit, features) for estimator in estimators],
        )
        assignments = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features)
            .drop("features")
        )
    cluster_summary = assignments.groupBy("cluster_no").agg(
        count("*").alias("precincts"),
        *[avg(name).alias(name) for name in SHARE_COLUMNS],
    )
    publish(cluster_summary, f"{output_dir}/clusters")
    return assignments
