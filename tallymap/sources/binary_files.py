"""List and read binary files as DataFrames, and decode them in parallel."""

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    unix_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.filesystem import open_file
from tallymap.operators.reshape import union_by_name
from tallymap.session import (
    apply_required_conf,
    get_parallelism,
    get_parallelism_for_size,
)
from tallymap.sources.listing import list_files
from tallymap.sources.tables import empty_table, stream_reader
from tallymap.staging import stage

# Takes a file's row and yields output batches as pairs of (constant columns, lists of values by column).
Decoder = Callable[
    [dict[str, Any]], Iterator[tuple[Mapping[str, Any], Mapping[str, Sequence]]]
]

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

BYTES_PER_TASK = 2**26

_SMALL_FILE_BYTES = 2**21
_CHUNK_SCHEMA = "file_id bigint, number bigint, size bigint, content binary"
_CODEC = "lz4"
_TARGET_BATCH_ROWS = 4096


def decode_files(
    files: DataFrame, decode: Decoder, schema: str, in_sets: bool = False
) -> DataFrame:
    """Decode each file into rows of ``schema``. Columns that the decoder omits come from the file's row.

    The files are not splittable, so a single task reads each one and only emits compressed columnar chunks.
    Converting the chunks to rows and writing them is most of the work, and a shuffle distributes it across the
    cluster, so a very large file is much less of a straggler. A file's rows are never all in memory at once.

    With ``in_sets``, files that share a ``file_id`` are decoded together; ``members`` maps their names to their bytes.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_partitions = get_parallelism(files.sparkSession)

    def decode_to_chunks(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (_iter_file_sets if in_sets else _iter_files)(file_batches):
            decoded = (
                _to_batch(arrow_schema, {**file, **constants}, columns)
                for constants, columns in decode(file)
            )
            for chunk_index, batch in enumerate(_coalesce_batches(decoded)):
                content = batch.serialize()
                chunk = [
                    file["file_id"],
                    chunk_index,
                    content.size,
                    pa.compress(content, _CODEC, asbytes=True),
                ]
                yield pa.record_batch(
                    [[value] for value in chunk],
                    ["file_id", "number", "size", "content"],
                )

    def deserialize_chunks(
        chunk_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            pa.ipc.read_record_batch(
                pa.decompress(chunk["content"], chunk["size"], _CODEC), arrow_schema
            )
            for chunk in _iter_files(chunk_batches)
        )

    partitioned = files.repartition(num_partitions, "file_id")
    chunks = (
        partitioned.sortWithinPartitions("file_id") if in_sets else partitioned
    ).mapInArrow(decode_to_chunks, _CHUNK_SCHEMA)
    return chunks.repartition(num_partitions, "file_id", "number").mapInArrow(
        deserialize_chunks, schema
    )


def decode_in_place(files: DataFrame, decode: Decoder, schema: str) -> DataFrame:
    """Decode a staged listing of ``path`` and ``length`` like :func:`decode_files`, without shuffling decoded rows.

    Only the listing is shuffled, and it is never collected to the driver. Small files are range-partitioned by path
    to keep similar rows together. Larger ones are hash-partitioned so that no task gets a whole folder of them.
    """
    spark = files.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def decode_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            _to_batch(arrow_schema, {**file, **constants}, columns)
            for file in _iter_files(file_batches)
            for constants, columns in decode(file)
        )

    is_small = col("length") <= _SMALL_FILE_BYTES
    staged_groups = []
    for is_small_group, total_bytes in (
        files.groupBy(is_small).agg(F.sum("length")).collect()
    ):
        group = files.filter(is_small == is_small_group)
        num_partitions = get_parallelism_for_size(spark, total_bytes, BYTES_PER_TASK)
        partitioned = (
            group.repartitionByRange(num_partitions, "path")
            if is_small_group
            else group.repartition(num_partitions, *files.columns)
        )
        staged_groups.append(stage(partitioned.sortWithinPartitions("path")))
    return (
        union_by_name(*staged_groups).mapInArrow(decode_partition, schema)
        if staged_groups
        else empty_table(spark, schema)
    )


def open_content(file: dict[str, Any]) -> BinaryIO:
    """Open a binary stream for a decoder, from the row's ``file_bytes`` if present and otherwise from its ``path``."""
    return (
        io.BytesIO(file["file_bytes"])
        if "file_bytes" in file
        else open_file(file["path"])
    )


def _iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _iter_file_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for _, (first, *others) in groupby(
        _iter_files(batches), lambda file: file["file_id"]
    ):
        yield {
            **first,
            "members": {
                file["file_name"]: file["file_bytes"] for file in (first, *others)
            },
        }


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to reduce the fixed per-batch overhead."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _TARGET_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_batch(
    schema: pa.Schema, constants: Mapping[str, Any], columns: Mapping[str, Sequence]
) -> pa.RecordBatch:
    """Build a batch from equal-length ``columns`` (one row if there are none). Other fields are constant or null."""
    num_rows = max(map(len, columns.values()), default=1)

    def build_array(field: pa.Field) -> pa.Array:
        if field.name in columns:
            return pa.array(columns[field.name], field.type)
        value = constants.get(field.name)
        return (
            pa.nulls(num_rows, field.type)
            if value is None
            else pa.repeat(pa.scalar(value, field.type), num_rows)
        )

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in schema], schema=schema
    )


def read_county_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``<folder>/county_id=<n>/`` in the format of the ``inbox_files`` and ``static_files`` tables.

    ``modified_at`` is in UTC. Spark skips empty files and those whose name starts with ``.`` or ``_``.
    """
    return _as_file_table(
        apply_required_conf(spark).read.load(
            folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
    )


def list_county_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files like :func:`read_county_files`, but include empty files and return ``path`` instead of the bytes.

    This lets a job filter the listing and open only the files it needs.
    """
    return _as_file_table(list_files(spark, folder))


def stream_county_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files like :func:`read_county_files`, picking up each new file name regardless of the file's age."""
    return _as_file_table(
        stream_reader(spark).load(
            folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
    )


def _as_file_table(listing: DataFrame) -> DataFrame:
    county_id = regexp_extract("path", r"/county_id=(-?\d+)/[^/]+$", 1).try_cast(
        "bigint"
    )
    file_name = substring_index("path", "/", -1)
    # The ID is stable across runs, and changes when a file is redelivered under the same name.
    file_id = shiftrightunsigned(xxhash64(county_id, file_name, "modificationTime"), 1)
    modified_utc = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=unix_millis("modificationTime").cast("decimal(15,0)") / 1000
    )
    return listing.filter(county_id.isNotNull()).select(
        file_id.alias("file_id"),
        county_id.alias("county_id"),
        file_name.alias("file_name"),
        modified_utc.alias("modified_at"),
        col("content").alias("file_bytes") if "content" in listing.columns else "path",
    )
