"""Shared DataFrame helpers for the operators: running Python on bounded chunks of text, and size-checked broadcasts."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.operators.joins import split_by_bloom_filter
from tallymap.session import apply_required_conf
from tallymap.staging import stage

# Intermediate arrays are tens of times larger than their input text, so tasks process this much text at a time.
BYTES_PER_CHUNK = 2**21
# Per-row overhead, so that a chunk of empty texts is also bounded.
_BYTES_PER_ROW = 16
# Narrow numeric tables are broadcast up to this row count, and shuffled above it.
MAX_BROADCAST_ROWS = 200_000

MIN_LONG = -(2**63)


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the required session config and cap Arrow batches at about one chunk. Called by every query and stage.

    Spark's default batches are up to 64 MB, and each task holds several copies of a batch off-heap.
    """
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_CHUNK * 15 // 16)
    )
    return apply_required_conf(spark)


def column(name: str) -> Column:
    """Return the column with this exact name, quoting it to handle dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def uniform_hash(*values: Column | str) -> Column:
    """Hash values to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*values), lit(2**53)) / 2**53


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def chunk_slices(values: pa.Array, limit: int = BYTES_PER_CHUNK) -> Iterator[slice]:
    """Yield row slices of texts or lists with a total length of at most ``limit``. A longer row gets its own slice."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = np.concatenate(
        [
            [0],
            np.cumsum(lengths.fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64),
        ]
    )
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def annotate(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``source``.

    Only ``source`` is sent to Python, and nothing is shuffled.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch):
                outputs = compute(batch[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )
        # This worker may now stay idle for a long time while other workers need the memory.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    compute_udf = arrow_udf(compute_chunks, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    output_cols = {name: col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, compute_udf(source))
        .withColumns(output_cols)
        .drop(result_col)
    )


class _PickleByValue:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, staged DataFrame if it is small. Spark splits skewed joins on larger ones."""
    return (
        broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact, null-safe key that is equal for rows with the same id and text."""
    return struct(
        column(id_col).cast("bigint").alias("id"),
        xxhash64(sanitize_text(text_col)).alias("digest"),
    )


def drop_rows_by_key(
    docs: DataFrame,
    keys: DataFrame,
    id_col: str,
    text_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop the documents whose :func:`row_key` is in ``keys.row_key``, which must be distinct and staged.

    If there are too many keys to broadcast, only documents whose id passes a Bloom filter are shuffled for the join.
    """
    key_col = unique_column_name(docs, "row_key")
    drop_keys = keys.select(col("row_key").alias(key_col))
    condition = row_key(id_col, text_col) == col(key_col)
    if drop_keys.count() <= max_broadcast_rows:
        return docs.join(broadcast(drop_keys), condition, "left_anti")
    candidates, unmatched = split_by_bloom_filter(
        docs, [column(id_col).cast("bigint")], keys.select("row_key.id")
    )
    return unmatched.union(candidates.join(drop_keys, condition, "left_anti"))


def flag_matching_ids(
    docs: DataFrame,
    lookup_df: DataFrame,
    flag_col: str,
    id_col: str = "doc_id",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the id is in ``lookup_df``, ignoring duplicates. Null ids never match.

    The result can be read repeatedly without a shuffle. If there are too many ids to broadcast, documents whose id
    passes a Bloom filter are joined once and staged, and the rest are not shuffled.
    """
    doc_id = column(id_col).cast("bigint")
    key_col = unique_column_name(docs, f"{flag_col}_id")
    ids = stage(lookup_df.select(doc_id.alias(key_col)).dropna().distinct())

    def add_flag(df: DataFrame, ids_df: DataFrame) -> DataFrame:
        return (
            df.join(ids_df, doc_id == column(key_col), "left")
            .withColumn(flag_col, column(key_col).isNotNull())
            .drop(key_col)
        )

    if ids.count() <= max_broadcast_rows:
        return add_flag(docs, broadcast(ids))
    candidates, unmatched = split_by_bloom_filter(docs, [doc_id], ids)
    return unmatched.withColumn(flag_col, lit(False)).union(
        stage(add_flag(candidates, ids))
    )
