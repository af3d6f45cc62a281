"""Builders for synthetic test tables, archives and shapefiles."""

import csv
import io
import json
import struct
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tallymap.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_GEOMETRY_TYPE = pa.struct(
    {
        "type": pa.string(),
        "coordinates": pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))),
    }
)


def make_arrow_table(name, rows):
    """Build the named input table from tuples in column order, padding short tuples with nulls."""
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(data_type, _GEOMETRY_TYPE))
            for column, data_type in columns
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(tables_dir, **rows_by_table):
    """Write every input table to ``tables_dir`` as Parquet and return the path. Omitted tables are empty."""
    Path(tables_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{tables_dir}/{name}.parquet",
        )
    return str(tables_dir)


def point(x, y):
    return {"type": "Point", "coordinates": [[[[float(x), float(y)]]]]}


def ring(*vertices):
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def box(x, y, side=1):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def polygon(*rings):
    return {"type": "Polygon", "coordinates": [list(rings)]}


def multipolygon(*polygons):
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


def december(day, hour=12):
    return datetime(2026, 12, day, hour)


def csv_bytes(header, rows, bom=False, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue().encode("utf-8-sig" if bom else "utf-8")


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def shp_bytes(shapes):
    """Serialize shapes as a polygon shapefile. Each shape is a list of rings, or ``None``."""
    records = b""
    for record_number, rings in enumerate(shapes, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            coords = [
                coord for vertices in rings for vertex in vertices for coord in vertex
            ]
            record_format = f"<i32x2i{len(ring_offsets)}i{len(coords)}d"
            content = struct.pack(
                record_format, 5, len(rings), len(coords) // 2, *ring_offsets, *coords
            )
        records += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(records) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + records
    )


def dbf_bytes(fields, rows, encoding="utf-8", deleted=(), width=16):
    header = struct.pack(
        "<4xIHH20x", len(rows), 33 + 32 * len(fields), 1 + width * len(fields)
    )
    descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width) for name in fields
    )
    records = [
        (b"*" if index in deleted else b" ")
        + b"".join(value.encode(encoding).ljust(width) for value in row)
        for index, row in enumerate(rows)
    ]
    return header + descriptors + b"\r" + b"".join(records)


def site_feature(site_id, name="HALL", address="1 MAIN ST", hours=None, geometry=None):
    properties = {
        "Vote Location Id": site_id,
        "Name": name,
        "Address": address,
        "Hours Of Operation": hours,
    }
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def collection_bytes(features, **json_options):
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, **json_options
    ).encode()
