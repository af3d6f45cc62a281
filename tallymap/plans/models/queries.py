"""Entry points for the model jobs, which read their inputs from the ``tables`` directory.

Each job writes its report to ``output_dir``, or a new shared temporary directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymap.operators.names import load_rules
from tallymap.plans.models import clusters, demand, forecast
from tallymap.sources.tables import read_table, read_tables
from tallymap.staging import new_temp_path


def forecast_final_votes(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each precinct's final votes from its early votes, with its county held out from training."""
    precincts = forecast.get_early_and_final_counts(
        *read_tables(spark, tables, "registration", "ballots")
    )
    return forecast.forecast_votes(
        precincts, output_dir or new_temp_path(spark, "forecast")
    )


def channel_mix_clusters(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Group precincts into four clusters by their shares of mail, drop box, drop-off and in-person votes."""
    shares = clusters.compute_channel_shares(read_table(spark, tables, "ballots"))
    return clusters.cluster_precincts(
        shares, output_dir or new_temp_path(spark, "clusters")
    )


def site_demand_model(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Return each site's actual votes and the votes predicted from its equipment and opening days."""
    site_votes, sites, allocations = read_tables(
        spark, tables, "site_votes", "sites", "allocations"
    )
    rules = read_table(spark, tables, "name_rules")
    equipped_sites = demand.get_equipped_sites(
        site_votes, sites, allocations, load_rules(rules)
    )
    return demand.expected_votes(
        equipped_sites, output_dir or new_temp_path(spark, "site-demand")
    )
