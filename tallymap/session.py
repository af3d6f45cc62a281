"""Spark session setup with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A very large county skews joins on county_id; splitting the skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a task with more than 128 sketch or list buffers falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Per-precinct running totals outgrow the heap, so keep streaming state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One refresh overflows the default codegen cache, so a stream would recompile its classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    The configuration only affects performance: every query returns the same rows in any session.
    """
    builder = SparkSession.builder.appName("tallymap").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return apply_required_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_required_conf(spark: SparkSession) -> SparkSession:
    """Apply the only setting required for correct results. Every query calls this when reading its tables.

    Spark 4.1 lets a union preserve the partitioning of its inputs. When one of their shuffles is then reused, it can
    skip a required shuffle and silently split groups. This restores the Spark 4.0 behavior. If you create your own
    session, call this before passing its DataFrames to the operators.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work that Spark would under-partition based on input size.

    This is one task per core, or the configured number of shuffle partitions if that is higher.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        int(configured) if configured and configured.isdigit() else 0,
        spark.sparkContext.defaultParallelism,
    )


def get_parallelism_for_size(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return :func:`get_parallelism`, increased if needed so that tasks average at most ``size_per_task``."""
    return max(get_parallelism(spark), -(-total_size // size_per_task))
