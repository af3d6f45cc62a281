"""Distributed file listing on the executors. Unlike Spark's built-in listing, it includes empty files."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    replace,
    timestamp_millis,
    try_url_decode,
    url_decode,
)
from pyspark.sql.types import StructType

from tallymap.filesystem import exists, resolve_arrow_path, qualify_path
from tallymap.session import apply_required_conf, get_parallelism
from tallymap.staging import stage

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.int64(), "length": pa.int64()}
)
_HIDDEN_PREFIXES = (".", "_")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of every file under ``folder`` (empty if it is missing).

    As elsewhere in Spark, names that start with ``.`` or ``_`` are hidden. Upload under a hidden name and rename
    the file once it is complete.
    """
    folder = qualify_path(apply_required_conf(spark), folder)

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            arrow_fs, root = resolve_arrow_path(folder)
            names = [
                info.base_name
                for info in arrow_fs.get_file_info(fs.FileSelector(root, True))
            ]
            visible_names = [
                name for name in names if not name.startswith(_HIDDEN_PREFIXES)
            ]
            yield pa.record_batch({"name": pa.array(visible_names, pa.string())})

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = resolve_arrow_path(folder)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            entry = arrow_fs.get_file_info(f"{root}/{name}")
            infos = (
                [entry]
                if entry.is_file
                else arrow_fs.get_file_info(
                    fs.FileSelector(entry.path, True, recursive=True)
                )
            )
            files = {
                info.path.removeprefix(root): info for info in infos if info.is_file
            }
            visible_files = [
                {
                    "path": folder + path,
                    "modified": info.mtime_ns // 10**6,
                    "length": info.size,
                }
                for path, info in files.items()
                if not any(
                    part.startswith(_HIDDEN_PREFIXES) for part in path.split("/")
                )
            ]
            yield pa.RecordBatch.from_pylist(visible_files, _LISTING_SCHEMA)

    names = spark.range(0, int(exists(spark, folder)), numPartitions=1).mapInArrow(
        list_top_level, "name string"
    )
    listing = names.repartition(get_parallelism(spark), "name").mapInArrow(
        list_recursively, "path string, modified long, length long"
    )
    return stage(
        listing.select(
            "path", timestamp_millis("modified").alias("modificationTime"), "length"
        )
    )


def input_file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def parse_numeric_partition(name: str, data_type: str = "bigint") -> Column:
    """Extract the value of the ``<name>=<number>`` partition from ``path``, or null if it is absent."""
    return (
        regexp_extract("path", rf".*/{name}=(-?\d+)/", 1)
        .try_cast(data_type)
        .alias(name)
    )


def parse_partition_values(partition_schema: StructType) -> list[Column]:
    """Extract each field's ``<name>=<value>`` partition value from ``path``, or null if it is absent."""

    def extract_value(name: str) -> Column:
        escaped = nullif(regexp_extract("path", f".*/{name}=([^/]*)/", 1), lit(""))
        return coalesce(try_url_decode(replace(escaped, lit("+"), lit("%2B"))), escaped)

    return [
        extract_value(field.name).try_cast(field.dataType).alias(field.name)
        for field in partition_schema
    ]
