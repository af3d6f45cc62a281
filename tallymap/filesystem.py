"""File system operations not covered by the DataFrame API.

Functions that take a SparkSession work on any file system Spark can access. The rest are for use on executors and
rely on Arrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Writer options that disable Hadoop's hidden checksum files on local and mounted disks, which would otherwise
# double the file count of a published folder. Other file systems ignore these options.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so executor-side code resolves it the same way Spark does."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a local path or a URI from :func:`qualify_path`."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading."""
    arrow_fs, arrow_path = resolve_arrow_path(path)
    return arrow_fs.open_input_file(arrow_path)


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``path`` only if the block exits without an error."""
    arrow_fs, arrow_path = resolve_arrow_path(path)
    parent_dir = arrow_path.rpartition("/")[0]
    arrow_fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, arrow_path)
