"""Materialize intermediate tables in the cluster's shared folder.

A staged table is computed once, survives executor loss, truncates the lineage of iterative jobs
and has size statistics, which Spark uses to decide whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymap import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymap-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/tallymap/{prefix}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, using the ``reader`` session if given or else its own."""
    spark = reader or df.sparkSession
    scope = _scope_folder.get()
    path = f"{scope}/{uuid.uuid4().hex}" if scope else new_temp_path(spark, "stage")
    df.write.options(**filesystem.NO_CHECKSUM_CONF).partitionBy(*partition_by).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[str]:
    """Write tables staged inside the block to a temporary folder, and delete it on exit."""
    folder = new_temp_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield folder
    finally:
        _scope_folder.reset(token)
        hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        hadoop_fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so the cluster does not idle between them.

    Waits for all of them to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
