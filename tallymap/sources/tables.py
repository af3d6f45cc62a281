"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymap import filesystem
from tallymap.functions.geometry import GEOMETRY_TYPE
from tallymap.session import apply_required_conf

SCHEMAS = {
    "counties": "county_id bigint, county_name string",
    "deliveries": "county_id bigint, snapshot int, file_name string, modified_at timestamp_ntz",
    "registration": (
        "county_id bigint, snapshot int, area_key string, area_name string, voter_county string, active_voters bigint"
    ),
    "ballots": (
        "county_id bigint, snapshot int, line_no bigint, area_key string, voting_type string, "
        "return_method string, voter_county string, votes bigint, extract_ts string"
    ),
    "site_votes": (
        "county_id bigint, snapshot int, site_name string, partial_address string, vote_date date, "
        "voter_county string, return_method string, votes bigint"
    ),
    "boundaries": f"county_id bigint, area_key string, geom {GEOMETRY_TYPE}",
    "sites": (
        f"site_id bigint, county_id bigint, site_name string, address string, opening_hours string, geom {GEOMETRY_TYPE}"
    ),
    "allocations": "site_id bigint, county_id bigint, size_class string, devices bigint, pollbooks bigint",
    "name_rules": "rule_no bigint, name_contains string, old_text string, new_text string",
    "run_history": (
        "county_id bigint, run_no bigint, active_voters bigint, total_votes bigint, cvr bigint, extract_ts string"
    ),
    "inbox_files": "file_id bigint, county_id bigint, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "static_files": "file_id bigint, county_id bigint, file_name string, file_bytes binary",
}

# Streams process a backlog in micro-batches of about this size, which limits reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30
_MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return (
        apply_required_conf(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def read_table_if_present(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, f"{folder}/{name}.parquet"):
        return read_table(spark, folder, name)
    return empty_table(spark, SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream of its existing files and any added later."""
    # A streaming source requires a plain path to be a folder, but a glob pattern can also match a single file.
    pattern = f"{literal_path(folder)}/{{{name}.parquet}}"
    return stream_reader(spark, bytes_per_batch).schema(SCHEMAS[name]).parquet(pattern)


def stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a reader that ingests every new file. By default, Spark skips files over a week older than the newest."""
    return apply_required_conf(spark).readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )
