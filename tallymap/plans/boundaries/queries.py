"""Entry points that run the geometry jobs on a directory of tables. Output defaults to a new shared temp directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallymap.election import BOUNDARY_KEYS, MAP_ZOOMS, SHAPE_DECIMALS, SHAPE_TOLERANCE
from tallymap.operators.geometry.coverage import simplify_coverage
from tallymap.plans.boundaries import shapes
from tallymap.plans.precincts.tallies import current_precincts
from tallymap.sources.tables import read_table, read_tables
from tallymap.staging import new_temp_path


def _read_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "boundaries")


def _read_current_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_precincts(*read_tables(spark, tables_dir, "registration", "ballots"))


def shrink_boundaries(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tolerance: float = SHAPE_TOLERANCE,
    decimals: int = SHAPE_DECIMALS,
) -> DataFrame:
    """Simplify all shapes, round their coordinates and write the result for later runs to reuse."""
    return shapes.write_simplified_boundaries(
        _read_boundaries(spark, tables_dir),
        output_dir or new_temp_path(spark, "shapes"),
        tolerance,
        decimals,
    )


def shared_border_simplify(
    spark: SparkSession, tables_dir: str, tolerance: float = shapes.OVERVIEW_TOLERANCE
) -> DataFrame:
    """Simplify the whole layer for an overview map without introducing gaps between adjacent shapes."""
    return shapes.transform_with_vertex_counts(
        _read_boundaries(spark, tables_dir),
        lambda layer: simplify_coverage(layer, BOUNDARY_KEYS, tolerance),
    )


def boundary_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the bounding box of each precinct and county, for zooming the map."""
    return shapes.compute_bounding_boxes(_read_boundaries(spark, tables_dir))


def county_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dissolve each county's precincts into a county outline."""
    return shapes.dissolve_by_county(_read_boundaries(spark, tables_dir))


def precinct_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find adjacent precincts and the length of their shared border."""
    return shapes.find_adjacent_precincts(_read_boundaries(spark, tables_dir))
