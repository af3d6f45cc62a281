"""Read polygon shapefiles (ESRI Shapefile Technical Description, 1998) into a feature table.

A shapefile must be read sequentially, so a single task splits it into records. Decoding the records into
polygons is most of the work, and is distributed across the cluster regardless of file size.
"""

import codecs
import struct
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, substring_index, when

from tallymap.functions.geometry import COORDINATES_TYPE, geometry
from tallymap.sources.binary_files import decode_files
from tallymap.staging import stage

PRECINCT_LAYER = "precincts"
# Maps the attribute fields of a precinct shapefile to output columns.
PRECINCT_FIELDS = {"PRECINCT": "area_key", "PLACE": "place"}

RECORDS_PER_BATCH = 2048

# Shape type codes: Null, then Polygon, PolygonZ and PolygonM.
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
# Byte offsets within a .shp file and within a polygon record.
_FILE_LENGTH_AT, _RECORDS_AT = 24, 100
_COUNTS_AT, _RINGS_AT = 36, 44
# The size of the .dbf header and of each field descriptor, the header terminator, and the deleted-row flag.
_DESCRIPTOR_BYTES = 32
_END_OF_FIELDS = 0x0D
_DELETED = ord("*")


def read_shapefiles(
    static_files: DataFrame,
    layer: str = PRECINCT_LAYER,
    fields: Mapping[str, str] = PRECINCT_FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Read each county's shapefile and return the shapes (``record_no``, string ``fields``, ``geom``) and the errors.

    A ``fault`` is ``missing_shp``, ``missing_dbf``, ``damaged_shp``, ``damaged_dbf`` or ``count_mismatch``.
    A county with an error produces no shapes. Geometries are not repaired or reprojected.
    """
    members = static_files.filter(
        col("file_name").isin(*[f"{layer}.{ext}" for ext in ("shp", "dbf", "cpg")])
    )
    file_sets = members.withColumns(
        {
            "file_id": col("county_id"),
            "file_name": substring_index("file_name", ".", -1),
        }
    )
    schema = (
        "county_id bigint, fault string, record_no bigint, shape binary, "
        + ", ".join(f"{column} string" for column in fields.values())
    )
    records = stage(
        decode_files(
            file_sets, partial(_split_into_records, fields=fields), schema, in_sets=True
        )
    )
    polygons = col("polygons")
    geometry_type = when(array_size(polygons) == 1, "Polygon").otherwise("MultiPolygon")
    shapes = (
        records.filter(col("fault").isNull())
        .withColumn("polygons", arrow_udf(_decode_shapes, COORDINATES_TYPE)("shape"))
        .withColumn(
            "geom", when(polygons.isNotNull(), geometry(geometry_type, polygons))
        )
        .select("county_id", "record_no", *fields.values(), "geom")
    )
    return shapes, records.filter(col("fault").isNotNull()).select("county_id", "fault")


def _split_into_records(
    file: dict[str, Any], fields: Mapping[str, str]
) -> Iterator[tuple[dict, dict]]:
    parsed, members = {}, file["members"]
    for extension, parse in (("shp", _parse_shp_records), ("dbf", _parse_dbf_rows)):
        if extension not in members:
            yield {"fault": f"missing_{extension}"}, {}
            return
        try:
            parsed[extension] = parse(memoryview(members[extension]))
        except (ValueError, IndexError, struct.error):
            yield {"fault": f"damaged_{extension}"}, {}
            return
    shapes, (rows, field_slices) = parsed["shp"], parsed["dbf"]
    if len(shapes) != len(rows):
        yield {"fault": "count_mismatch"}, {}
        return
    encoding = _resolve_encoding(members.get("cpg"))
    active_indices = [index for index, row in enumerate(rows) if row[0] != _DELETED]
    for start in range(0, len(active_indices), RECORDS_PER_BATCH):
        batch = active_indices[start : start + RECORDS_PER_BATCH]
        columns = {
            "record_no": [index + 1 for index in batch],
            "shape": [bytes(shapes[index]) for index in batch],
        }
        for name, column in fields.items():
            field_slice = field_slices.get(name, slice(0))
            columns[column] = [
                str(rows[index][field_slice], encoding, "replace").rstrip(" ") or None
                for index in batch
            ]
        yield {}, columns


def _parse_shp_records(shp: memoryview) -> list[memoryview]:
    """Return the content of each record, checking for truncation. Stored lengths are in 16-bit words."""
    end = 2 * struct.unpack_from(">i", shp, _FILE_LENGTH_AT)[0]
    if not _RECORDS_AT <= end <= len(shp):
        raise ValueError("the file is cut short")
    records, offset = [], _RECORDS_AT
    while offset < end:
        _, num_words = struct.unpack_from(">iI", shp, offset)
        start = offset + 8
        offset = offset + 8 + 2 * num_words
        if offset > end:
            raise ValueError("a record is cut short")
        records.append(shp[start:offset])
        _parse_ring_offsets(records[-1])
    return records


def _parse_ring_offsets(record: bytes | memoryview) -> list[int]:
    """Return the index of each ring's first vertex followed by the vertex count, or an empty list for a null shape."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return []
    num_rings, num_vertices = struct.unpack_from("<II", record, _COUNTS_AT)
    if (
        shape_type not in _POLYGON_SHAPES
        or _RINGS_AT + 4 * num_rings + 16 * num_vertices > len(record)
    ):
        raise ValueError("not a whole polygon")
    return [*struct.unpack_from(f"<{num_rings}I", record, _RINGS_AT), num_vertices]


def _parse_dbf_rows(dbf: memoryview) -> tuple[list[memoryview], dict[str, slice]]:
    """Return the rows of a dBASE table and the byte range of each field within a row."""
    num_rows, header_size, row_size = struct.unpack_from("<IHH", dbf, 4)
    if row_size == 0 or header_size + num_rows * row_size > len(dbf):
        raise ValueError("the table is cut short")
    field_slices, offset = {}, 1
    for descriptor_offset in range(_DESCRIPTOR_BYTES, header_size, _DESCRIPTOR_BYTES):
        if dbf[descriptor_offset] == _END_OF_FIELDS:
            break
        name, size = struct.unpack_from("<11s5xB", dbf, descriptor_offset)
        field_slices[name.split(b"\0")[0].decode("latin-1").strip()] = slice(
            offset, offset + size
        )
        offset += size
    return [
        dbf[start : start + row_size]
        for start in range(header_size, header_size + num_rows * row_size, row_size)
    ], field_slices


def _resolve_encoding(cpg: bytes | None) -> str:
    """Return the text encoding named in a .cpg file, falling back to UTF-8 if it is missing or unknown."""
    name = (
        (cpg or b"")
        .decode("utf-8-sig", "replace")
        .strip("\0 \t\r\n")
        .removeprefix("ANSI ")
    )
    if name.isdigit() and name.startswith("8859"):
        name = f"iso8859-{name[4:]}"
    try:
        b" ".decode(name, "replace")
    except (LookupError, ValueError):
        return "utf-8"
    return codecs.lookup(name).name


def _decode_shapes(records: pa.Array) -> pa.Array:
    coordinates_type = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
    return pa.array(
        [_parse_polygons(record) for record in records.to_pylist()], coordinates_type
    )


def _parse_polygons(record: bytes) -> list | None:
    """Group rings into polygons. The first ring and each clockwise ring start a polygon; the rest are its holes."""
    ring_offsets = _parse_ring_offsets(record)
    if not ring_offsets:
        return None
    points = np.frombuffer(
        record, "<f8", 2 * ring_offsets[-1], _RINGS_AT + 4 * (len(ring_offsets) - 1)
    ).reshape(-1, 2)
    polygons = []
    for ring in filter(len, np.split(points, ring_offsets[1:-1])):
        if not polygons or _is_clockwise(ring):
            polygons.append([])
        polygons[-1].append(ring.tolist())
    return polygons or None


def _is_clockwise(ring: np.ndarray) -> bool:
    """Return whether the signed area is negative, using exact arithmetic when rounding error could flip the sign."""
    x, y = (ring - ring[0]).T
    xy_terms = x[:-1] * y[1:]
    yx_terms = x[1:] * y[:-1]
    area = xy_terms.sum() - yx_terms.sum()
    error_bound = (
        (len(ring) + 4)
        * np.finfo(float).eps
        * (np.abs(xy_terms).sum() + np.abs(yx_terms).sum())
    )
    if abs(area) <= error_bound < np.inf:
        exact_points = [(Fraction(x), Fraction(y)) for x, y in ring.tolist()]
        area = sum(
            x1 * y2 - x2 * y1
            for (x1, y1), (x2, y2) in zip(
                exact_points, exact_points[1:] + exact_points[:1]
            )
        )
    return area < 0
