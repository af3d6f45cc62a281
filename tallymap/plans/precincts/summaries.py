"""Precinct and county summaries: channel mix, out-of-county ballots, turnout percentiles and reporting precincts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    xxhash64,
)

from tallymap.election import COUNTY_KEYS, DELIVERY_KEYS
from tallymap.functions.numbers import total
from tallymap.functions.text import first_matching_label
from tallymap.operators.joins import with_totals
from tallymap.operators.ranking import contains_position, rank_within, with_positions
from tallymap.operators.reshape import sum_by
from tallymap.plans.precincts.tallies import current, precinct
from tallymap.staging import stage

PERCENTILES = (10, 25, 50, 75, 90)
# A sketch of 2^14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def rollup_votes_by_channel(ballots: DataFrame) -> DataFrame:
    """Roll up current votes by voting type and return method, with subtotals, per county and across all counties."""
    dimensions = ["voting_type", "return_method"]
    channel_votes = current(
        lambda df: sum_by(
            df, [*DELIVERY_KEYS, *dimensions], ["votes"], keep_null_keys=True
        ),
        ballots,
    )
    grouping_sets = [
        [*county_keys, *dimensions[:depth]]
        for county_keys in (COUNTY_KEYS, [])
        for depth in (2, 1, 0)
    ]
    detail_level = first_matching_label(
        {"total": grouping("voting_type") == 1, "type": grouping("return_method") == 1},
        "method",
    )
    rollup = stage(
        channel_votes.groupingSets(grouping_sets, *COUNTY_KEYS, *dimensions).agg(
            detail_level.alias("detail"), total("votes").alias("votes")
        )
    )
    totals = rollup.filter(col("detail") == "total").select(
        col("county_id").alias("total_of"), col("votes").alias("all_votes")
    )
    return rollup.join(totals, col("county_id").eqNullSafe(col("total_of"))).select(
        *COUNTY_KEYS,
        "detail",
        *dimensions,
        "votes",
        try_divide("votes", "all_votes").alias("share")
    )


def compute_out_of_county_flows(ballots: DataFrame, counties: DataFrame) -> DataFrame:
    """Count each county's current out-of-county ballots by the voter's home county, ranked by descending votes."""

    def sum_votes_by_precinct(df: DataFrame) -> DataFrame:
        return df.groupBy(*DELIVERY_KEYS, "voter_county", precinct()).agg(
            total("votes").alias("votes")
        )

    flows = stage(
        current(sum_votes_by_precinct, ballots)
        .groupBy(*COUNTY_KEYS, "voter_county")
        .agg(total("votes").alias("votes"), count("precinct").alias("precincts"))
    )
    out_of_county = flows.join(counties, COUNTY_KEYS).filter(
        col("voter_county") != col("county_name")
    )
    shares = with_totals(
        out_of_county,
        sum_by(flows, COUNTY_KEYS, ["votes"]),
        COUNTY_KEYS,
        {"votes": "all_votes"},
    ).select(*flows.columns, try_divide("votes", "all_votes").alias("share"))
    return rank_within(
        shares, COUNTY_KEYS, [col("votes").desc(), col("voter_county")], "flow_rank"
    )


def compute_turnout_percentiles(
    precincts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute precinct turnout percentiles per delivery, and per snapshot number across all counties.

    Turnout has at most 1,001 distinct values, so a histogram is both exact and smaller than a quantile sketch.
    """
    grouping_sets = [[*DELIVERY_KEYS, "pctvote"], ["snapshot", "pctvote"]]
    histogram = precincts.groupingSets(grouping_sets, *DELIVERY_KEYS, "pctvote").count()
    position = greatest(ceil(col("group_size") * col("percentile") / 100), lit(1))
    return (
        with_positions(histogram, DELIVERY_KEYS, "pctvote")
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(contains_position(position))
        .select(
            *DELIVERY_KEYS,
            "percentile",
            col("group_size").alias("precincts"),
            "pctvote"
        )
    )


def estimate_reporting_precincts(ballots: DataFrame) -> DataFrame:
    """Estimate the distinct precincts with ballots returned by each method, per snapshot number and cumulatively.

    HyperLogLog sketches are mergeable, so the cumulative count needs no second pass and only sketches are shuffled.
    """
    returned_ballots = ballots.filter(
        col("area_key").isNotNull()
        & col("return_method").isNotNull()
        & (col("votes") > 0)
    )
    sketches = (
        returned_ballots.select("snapshot", "return_method", *COUNTY_KEYS, precinct())
        .groupBy("snapshot", "return_method")
        .agg(
            hll_sketch_agg(xxhash64(*COUNTY_KEYS, "precinct"), HLL_LG_CONFIG_K).alias(
                "sketch"
            )
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("return_method").orderBy("snapshot")
    )
    return sketches.select(
        "snapshot",
        "return_method",
        hll_sketch_estimate("sketch").alias("precincts"),
        hll_sketch_estimate(cumulative_sketch).alias("precincts_so_far"),
    )
