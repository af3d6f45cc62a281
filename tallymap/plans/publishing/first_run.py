"""Initial load: publish a new county's map layers from its raw files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tallymap.election import ARCHIVE_KEYS, BOUNDARY_KEYS, COUNTY_KEYS
from tallymap.functions.numbers import parse_count
from tallymap.functions.text import NameRule, first_matching_label
from tallymap.operators.joins import enrich
from tallymap.operators.quality import find_unmatched_rows
from tallymap.operators.reshape import union_by_name
from tallymap.plans.ingest.archives import OK
from tallymap.plans.ingest.map_files import (
    deduplicate_sites,
    load_allocations,
    load_boundaries,
    load_sites,
)
from tallymap.plans.precincts.tallies import with_turnout
from tallymap.plans.publishing.publication import MapInputs, Publication, Published
from tallymap.plans.publishing.refresh import newest_archives, publish_newest
from tallymap.sinks.versioned import VersionedTable, publish, read_current
from tallymap.sources.tables import SCHEMAS, empty_table
from tallymap.staging import run_concurrently

_MAP_TABLES = ("boundaries", "sites", "allocations")


def first_run(
    static_files: DataFrame,
    inbox_files: DataFrame,
    counties: DataFrame,
    rules: Sequence[NameRule],
    out: str,
    **layer_options,
) -> DataFrame:
    """Parse each county's map files, publish its latest archive against them, and return one row per feature.

    ``out`` becomes a :class:`Publication` that also stores the parsed ``boundaries``, ``sites`` and
    ``allocations`` for later runs. ``<out>/skipped_counties`` records each skipped county and the reason.
    """
    spark = static_files.sparkSession
    boundaries, sites, allocations = run_concurrently(
        spark,
        lambda: load_boundaries(static_files, out),
        lambda: load_sites(static_files, out),
        lambda: load_allocations(static_files, out),
    )
    new_counties = static_files.select(*COUNTY_KEYS).distinct()
    boundary_checks = union_by_name(
        read_current(spark, f"{out}/boundaries_skipped"), _check_join_keys(boundaries)
    )
    valid_counties = boundary_checks.filter(col("fault").isNull()).join(
        new_counties, COUNTY_KEYS, "left_semi"
    )

    publication = Publication(spark, out)
    inputs = MapInputs(
        counties,
        boundaries,
        deduplicate_sites(sites),
        allocations,
        rules,
        **layer_options,
    )
    empty_history = empty_table(spark, SCHEMAS["run_history"])
    published = publish_newest(
        newest_archives(inbox_files, valid_counties), inputs, empty_history, publication
    )

    reason = coalesce(
        when(~col("has_shapefile"), "missing_shp"), "fault", "status", lit("no_archive")
    )
    county_statuses = enrich(
        enrich(new_counties, boundary_checks, COUNTY_KEYS, found="has_shapefile"),
        published.files,
        COUNTY_KEYS,
    )
    skipped_counties = county_statuses.select(
        *COUNTY_KEYS, reason.alias("reason")
    ).filter(col("reason") != OK)
    publish(skipped_counties, f"{out}/skipped_counties", COUNTY_KEYS, new_counties)
    return _collect_features(published, publication)


def with_first_run_tables(inputs: MapInputs, out: str) -> MapInputs:
    """Merge the map tables that :func:`first_run` wrote to ``out`` into ``inputs``, for use in later runs."""
    spark = inputs.counties.sparkSession
    if not VersionedTable(spark, f"{out}/skipped_counties").exists():
        return inputs
    boundaries, sites, allocations = (
        read_current(spark, f"{out}/{name}") for name in _MAP_TABLES
    )
    valid_counties = _check_join_keys(boundaries).filter(col("fault").isNull())
    merged_tables = {}
    for name, parsed_df in zip(
        _MAP_TABLES, (boundaries, deduplicate_sites(sites), allocations)
    ):
        input_df = getattr(inputs, name)
        merged_tables[name] = union_by_name(
            find_unmatched_rows(input_df, valid_counties, COUNTY_KEYS),
            parsed_df.join(valid_counties, COUNTY_KEYS).select(*input_df.columns),
        )
    return replace(inputs, **merged_tables)


def _check_join_keys(boundaries: DataFrame) -> DataFrame:
    """Check each county's boundaries for null or duplicate join keys. ``fault`` is null if there are none."""
    key_checks = {
        "null_key": bool_or(col("area_key").isNull()),
        "repeated_key": F.max("count") > 1,
    }
    return (
        boundaries.groupBy(*BOUNDARY_KEYS)
        .count()
        .groupBy(*COUNTY_KEYS)
        .agg(first_matching_label(key_checks).alias("fault"))
    )


def _collect_features(published: Published, publication: Publication) -> DataFrame:
    def select_features(df: DataFrame, layer: str, key_col: str, *metrics) -> DataFrame:
        return df.select(
            *COUNTY_KEYS,
            lit(layer).alias("layer"),
            col(key_col).alias("feature_key"),
            *metrics,
        )

    precincts, totals = (
        published.precinct_layer.filter(col("is_total") == is_total)
        for is_total in (False, True)
    )
    totals = totals.select(*ARCHIVE_KEYS, "precinct").join(
        with_turnout(publication.archives.read()), ARCHIVE_KEYS
    )
    return union_by_name(
        select_features(
            precincts,
            "precinct",
            "precinct",
            parse_count("total_votes").alias("votes"),
            "pctvote",
        ),
        select_features(
            totals, "total", "precinct", col("total_votes").alias("votes"), "pctvote"
        ),
        select_features(
            published.site_layer, "vote_center", "address", "votes", "devices"
        ),
    )
