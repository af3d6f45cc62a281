"""Versioned output tables with atomic commits.

Every write goes to a new version folder and is committed by creating its marker::

    rows/version=<id>/   the data files of one write
    keys/version=<id>/   the keys whose earlier rows it replaces (absent for a full overwrite)
    done/<id>            the commit marker, created last

An interrupted job leaves uncommitted files, which readers ignore. This module never deletes files:
:meth:`VersionedTable.superseded` lists what a retention policy may remove. A table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymap import filesystem
from tallymap.operators.reshape import union_by_name
from tallymap.sources.listing import list_files, parse_partition_values
from tallymap.sources.tables import empty_table

# After this many versions, the next write compacts a Parquet table to keep reads cheap.
# Text files are never compacted: they are documents whose lines must stay together and in order.
MAX_LIVE_VERSIONS = 32


class _Version(NamedTuple):
    """A parsed version ID. ``batches`` is the number of micro-batches committed as of this version."""

    number: int
    is_whole: bool
    batches: int
    token: str

    def __str__(self) -> str:
        return f"v{self.number:010d}_{'whole' if self.is_whole else 'part'}_{self.batches}_{self.token}"

    @classmethod
    def parse(cls, name: str) -> "_Version":
        number, write_mode, batches, token = name.split("_")
        return cls(int(number[1:]), write_mode == "whole", int(batches), token)


@dataclass(frozen=True)
class VersionedTable:
    """A table in ``folder`` that supports atomic overwrites and upserts by ``keys``.

    ``save`` is an optional callback that writes rows to a new folder in place of Spark's writer.
    """

    spark: SparkSession
    folder: str
    schema: str | StructType | None = None
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    save: Callable[[DataFrame, str], None] | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_versions())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        return any(version.batches > batch_id for version in self._live_versions())

    def read(self, path_column: str | None = None) -> DataFrame:
        """Read the current rows, isolated from later writes. ``path_column`` adds each row's source file path."""
        versions = self._live_versions()
        table_schema = self._declared()
        file_schema = table_schema and StructType(
            [field for field in table_schema if field.name not in self.partition_by]
        )
        df = self._load(
            "rows",
            versions,
            format=self.file_format,
            schema=file_schema,
            **self.options,
        )
        if df is None:
            if table_schema is None:
                raise FileNotFoundError(f"Nothing has been published in {self.folder}")
            df = empty_table(self.spark, table_schema)
            return (
                df.withColumn(path_column, lit(None).cast("string"))
                if path_column
                else df
            )
        columns = [
            col(field.name).cast(field.dataType)
            for field in table_schema or df.drop("version").schema
        ]
        if path_column:
            df, columns = df.withColumn(path_column, col("_metadata.file_path")), [
                *columns,
                path_column,
            ]
        return self._without_replaced(df, versions).select(*columns)

    def files(self) -> DataFrame:
        """List the keys, ``path`` and ``length`` of the current files. Requires a schema and partitioning by key.

        The listing runs on the executors, whereas :meth:`read` holds every path on the driver.
        """
        versions = self._live_versions()
        key_schema = StructType([self._declared()[key] for key in self.keys])
        listings = [
            list_files(self.spark, f"{self.folder}/rows/version={version}").withColumn(
                "version", lit(str(version))
            )
            for version in versions
        ]
        files = union_by_name(
            empty_table(self.spark, "path string, length bigint"), *listings
        ).select("*", *parse_partition_values(key_schema))
        return self._without_replaced(files, versions).select(
            *self.keys, "path", "length"
        )

    def newest_folder(self) -> str:
        """Return the data folder of the latest commit. After :meth:`overwrite`, it holds the entire table."""
        return f"{self.folder}/rows/version={self._live_versions()[-1]}"

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, None, None)

    def replace(
        self, df: DataFrame, scope: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        """Upsert ``df``, replacing stored rows with matching keys and leaving all others untouched.

        Pass ``scope`` with all the keys to replace when some of them no longer have rows. Streams pass their
        ``batch_id`` so that :meth:`has_batch` can detect a replay after a restart.
        """
        replaced_keys = (df if scope is None else scope).select(*self.keys).distinct()
        versions = self._live_versions()
        if len(versions) >= MAX_LIVE_VERSIONS and self.file_format == "parquet":
            self.overwrite(self.read())
        self._write(df, replaced_keys if versions else None, batch_id)

    def superseded(self) -> list[str]:
        """List the paths that new readers no longer use: superseded versions and aborted writes."""
        live_versions = self._live_versions()
        return [
            f"{self.folder}/{subfolder}/{name}"
            for subfolder in (("done", "keys", "rows") if live_versions else ())
            for name in filesystem.list_names(self.spark, f"{self.folder}/{subfolder}")
            if (version := _Version.parse(name.removeprefix("version=")))
            not in live_versions
            and version.number <= live_versions[-1].number
        ]

    def _without_replaced(
        self, df: DataFrame, versions: Sequence[_Version]
    ) -> DataFrame:
        if len(versions) <= 1:
            return df
        replaced_keys = self._load("keys", versions[1:], format="parquet")
        join_keys = replaced_keys.drop("version").columns
        latest_by_key = replaced_keys.groupBy(*join_keys).agg(
            F.max("version").alias("replaced_in")
        )
        key_conditions = [df[key].eqNullSafe(latest_by_key[key]) for key in join_keys]
        return df.join(
            latest_by_key,
            [*key_conditions, df["version"] < latest_by_key["replaced_in"]],
            "left_anti",
        )

    def _write(
        self, df: DataFrame, replaced_keys: DataFrame | None, batch_id: int | None
    ) -> None:
        previous = max(self._live_versions(), default=_Version(0, True, 0, ""))
        batch_count = previous.batches if batch_id is None else batch_id + 1
        version = _Version(
            previous.number + 1,
            replaced_keys is None,
            batch_count,
            uuid.uuid4().hex[:12],
        )
        (self.save or self._save)(df, f"{self.folder}/rows/version={version}")
        if replaced_keys is not None:
            replaced_keys.write.parquet(f"{self.folder}/keys/version={version}")
        filesystem.create_marker(self.spark, f"{self.folder}/done/{version}")

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.select(*(self._declared() or df.schema).names).write.partitionBy(
            *self.partition_by
        )
        writer.options(**filesystem.NO_CHECKSUM_CONF, **self.options).save(
            folder, self.file_format
        )

    def _live_versions(self) -> list[_Version]:
        """Return the committed versions, starting from the latest full overwrite."""
        versions = [
            _Version.parse(name)
            for name in filesystem.list_names(self.spark, f"{self.folder}/done")
        ]
        start = max(
            (index for index, version in enumerate(versions) if version.is_whole),
            default=0,
        )
        return versions[start:]

    def _load(
        self, subfolder: str, versions: Sequence[_Version], **options
    ) -> DataFrame | None:
        """Load the given versions in one scan with a ``version`` column, or return ``None`` if there are no files."""
        if not versions:
            return None
        base = f"{self.folder}/{subfolder}"
        df = self.spark.read.load(
            [f"{base}/version={version}" for version in versions],
            basePath=base,
            **options,
        )
        return df if "version" in df.columns else None

    def _declared(self) -> StructType | None:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return schema and schema.toNullable()


def publish(
    df: DataFrame, folder: str, keys: Sequence[str] = (), scope: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` to a versioned Parquet table and return the table's contents after the commit.

    With ``keys``, only rows whose keys appear in ``scope`` (``df`` by default) are replaced.
    """
    table = VersionedTable(df.sparkSession, folder, df.schema, keys)
    if keys:
        table.replace(df, scope)
    else:
        table.overwrite(df)
    return table.read()


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of a published Parquet table."""
    return VersionedTable(spark, folder).read()
