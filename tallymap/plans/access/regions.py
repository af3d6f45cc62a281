"""Connected regions of low turnout, for outreach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallymap.election import COUNTY_KEYS
from tallymap.operators.geometry.topology import build_border_graph
from tallymap.operators.graph import assign_node_ids, with_components
from tallymap.plans.precincts.standing import attach_geometry

# Turnout at or below this percentage counts as low.
LOW_TURNOUT_THRESHOLD = 60


def find_low_turnout_regions(
    precincts: DataFrame,
    boundaries: DataFrame,
    threshold: float = LOW_TURNOUT_THRESHOLD,
) -> DataFrame:
    """Label each low-turnout precinct with its region: a connected component of such precincts that may span counties."""
    low_turnout_df = attach_geometry(boundaries, precincts).filter(
        (col("pctvote") <= threshold) & col("geom").isNotNull()
    )
    nonvoters = (col("active_voters") - col("total_votes")).alias("nonvoters")
    shapes = assign_node_ids(
        low_turnout_df.select(
            *COUNTY_KEYS, col("area_key").alias("precinct"), nonvoters, "geom"
        )
    )
    members = with_components(shapes, build_border_graph(shapes, "node"))
    regions = members.groupBy("component").agg(
        F.min(struct(*COUNTY_KEYS, "precinct")).alias("first"),
        count("*").alias("region_size"),
        F.sum("nonvoters").alias("region_nonvoters"),
    )
    return members.join(regions, "component").select(
        *COUNTY_KEYS,
        "precinct",
        col("first.county_id").alias("region_county_id"),
        col("first.precinct").alias("region_precinct"),
        "region_size",
        "region_nonvoters",
    )
