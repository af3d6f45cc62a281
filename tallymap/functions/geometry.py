"""Column expressions for geometries.

A geometry is a struct of ``type`` and ``coordinates``. Coordinates are nested by polygon, ring and vertex, with each
vertex as longitude and latitude in degrees. Points and Polygons are padded to that depth so all types share a schema.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    asinh,
    atan,
    conv,
    exists,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    radians,
    signum,
    sinh,
    struct,
    tan,
    transform,
    when,
)

from tallymap.functions import ColumnOrName, as_column
from tallymap.functions.numbers import zero_if_null

RING_TYPE = "array<array<double>>"
COORDINATES_TYPE = f"array<array<{RING_TYPE}>>"
GEOMETRY_TYPE = f"struct<type:string,coordinates:{COORDINATES_TYPE}>"

EARTH_RADIUS_M = 6371008.8
_CURVE_CELLS_PER_DEGREE = 2**16


def geometry(geom_type: Column, coordinates: Column) -> Column:
    """Build a geometry struct from a type and padded coordinates."""
    return struct(geom_type.alias("type"), coordinates.alias("coordinates"))


def with_coordinates(geom: ColumnOrName, coordinates: Column) -> Column:
    """Replace the coordinates of ``geom``, preserving null geometries."""
    geom = as_column(geom)
    return when(geom.isNotNull(), geometry(geom["type"], coordinates))


def map_rings(geom: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each ring of ``geom``."""
    geom = as_column(geom)
    return with_coordinates(
        geom, transform(geom["coordinates"], lambda polygon: transform(polygon, func))
    )


def rings(geom: ColumnOrName) -> Column:
    """Return the exterior and interior rings of all polygons."""
    return flatten(as_column(geom)["coordinates"])


def vertices(geom: ColumnOrName) -> Column:
    """Return the vertices of all rings, including closing vertices."""
    return flatten(rings(geom))


def vertex_count(geom: ColumnOrName) -> Column:
    """Count the vertices in a geometry, returning 0 for null."""
    return zero_if_null(array_size(vertices(geom))).cast("bigint")


def ordinates(points: Column, axis: int) -> Column:
    """Extract the longitudes (axis 0) or latitudes (axis 1) from an array of vertices."""
    return transform(points, lambda vertex: vertex[axis])


def longitude(point: ColumnOrName) -> Column:
    """Return the longitude of a Point."""
    return as_column(point)["coordinates"][0][0][0][0]


def latitude(point: ColumnOrName) -> Column:
    """Return the latitude of a Point."""
    return as_column(point)["coordinates"][0][0][0][1]


def edges(ring: Column) -> Column:
    """Return a ring's edges as structs of consecutive vertices ``a`` and ``b``."""
    edge_count = greatest(array_size(ring) - 1, lit(0))
    return arrays_zip(
        F.slice(ring, 1, edge_count).alias("a"), F.slice(ring, 2, edge_count).alias("b")
    )


def remove_repeated_points(ring: Column) -> Column:
    """Remove consecutive duplicate vertices from a ring."""
    return F.filter(
        ring, lambda vertex, index: ~vertex.eqNullSafe(get(ring, index - 1))
    )


def contains_point(geom: ColumnOrName, x: Column, y: Column) -> Column:
    """Run a point-in-polygon test using ray casting (even-odd rule). Boundary points count as inside."""

    def cross_product(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        return (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])

    def in_edge_bounds(edge: Column, axis: int, value: Column) -> Column:
        endpoints = edge["a"][axis], edge["b"][axis]
        return value.between(least(*endpoints), greatest(*endpoints))

    def crosses_ray(edge: Column) -> Column:
        starts_above = edge["a"][1] > y
        ends_above = edge["b"][1] > y
        return (starts_above != ends_above) & ((cross_product(edge) > 0) == ends_above)

    all_edges = flatten(transform(rings(geom), edges))
    is_inside = array_size(F.filter(all_edges, crosses_ray)) % 2 == 1
    return is_inside | exists(
        all_edges,
        lambda edge: in_edge_bounds(edge, 1, y)
        & in_edge_bounds(edge, 0, x)
        & (cross_product(edge) == 0),
    )


def z_order(x: Column, y: Column) -> Column:
    """Compute a point's Z-order (Morton) code. Sorting by it keeps nearby points together."""

    def spread_bits(degrees: Column) -> Column:
        cell = floor(pmod(degrees + 180, lit(360)) * _CURVE_CELLS_PER_DEGREE)
        return conv(F.bin(cell), 4, 10).cast("bigint")

    return spread_bits(x) * 2 + spread_bits(y)


def tile_column(lon: Column, zoom: Column) -> Column:
    """Return the Web Mercator tile column containing a longitude."""
    return _tile_number((lon + 180) / 360, zoom)


def tile_row(lat: Column, zoom: Column) -> Column:
    """Return the Web Mercator tile row containing a latitude. Rows are numbered from north to south."""
    tan_lat = tan(radians(lat))
    # Spark's asinh loses precision on negative arguments.
    return _tile_number(
        (1 - signum(tan_lat) * asinh(F.abs(tan_lat)) / math.pi) / 2, zoom
    )


def tile_west(tile_x: Column, zoom: Column) -> Column:
    """Return the longitude of a tile column's western edge."""
    return tile_x / F.pow(2.0, zoom) * 360 - 180


def tile_north(tile_y: Column, zoom: Column) -> Column:
    """Return the latitude of a tile row's northern edge."""
    return F.degrees(atan(sinh(math.pi * (1 - 2 * tile_y / F.pow(2.0, zoom)))))


def _tile_number(fraction: Column, zoom: Column) -> Column:
    tiles_per_axis = F.pow(2.0, zoom)
    return floor(
        greatest(least(fraction * tiles_per_axis, tiles_per_axis - 1), lit(0.0))
    )
