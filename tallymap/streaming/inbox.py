"""Streaming jobs that automatically publish archives as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if
from pyspark.sql.streaming import DataStreamWriter

from tallymap.election import COUNTY_KEYS
from tallymap.operators.joins import enrich
from tallymap.plans.publishing.backfill import run_backfill, find_pending_files
from tallymap.plans.publishing.publication import COPY, TOTALS, MapInputs, Publication
from tallymap.sources.binary_files import list_county_files
from tallymap.sources.listing import input_file_path
from tallymap.sources.tables import SCHEMAS, literal_path, stream_table
from tallymap.staging import new_temp_path
from tallymap.streaming.batches import for_each_batch


def watch_inbox(
    tables: str, inputs: MapInputs, earlier_runs: DataFrame, out: str
) -> DataStreamWriter:
    """Update the :class:`Publication` in ``out`` as rows are appended to the ``inbox_files`` table.

    Failed archives are quarantined without stopping the stream. A late-arriving archive is added to the history
    at its extract time and does not become current. The stream contains only the paths of the table's new files,
    so each archive is read once, directly from the source.
    """
    spark = inputs.counties.sparkSession

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            files = spark.read.schema(SCHEMAS["inbox_files"]).parquet(
                *map(literal_path, paths)
            )
            run_backfill(files, inputs, earlier_runs, Publication(spark, out))

    new_paths = stream_table(spark, tables, "inbox_files").select(
        input_file_path().alias("path")
    )
    return for_each_batch(
        new_paths, out, publish_batch, condense=lambda batch_df: batch_df.distinct()
    )


def watch_inbox_folder(
    folder: str, inputs: MapInputs, earlier_runs: DataFrame, out: str
) -> DataStreamWriter:
    """Like :func:`watch_inbox`, but poll ``<folder>/county_id=<n>/`` for archives.

    Spark's file source processes each path once, so it would miss an archive redelivered under the same name.
    A rate stream triggers polling instead: each batch lists the folder, and the publication tracks processed files.
    """
    spark = inputs.counties.sparkSession

    def publish_pending(_: DataFrame, batch_id: int) -> None:
        files = list_county_files(spark, folder)
        publication = Publication(spark, out)
        # The first batch also completes any work left by an interrupted job.
        if batch_id == 0 or not find_pending_files(files, publication).isEmpty():
            run_backfill(files, inputs, earlier_runs, publication)

    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(rate_stream, new_temp_path(spark, "clock"), publish_pending)


def summarize_inbox(publication: Publication) -> DataFrame:
    """Return each mapped county's current archive and its counts of distinct published and rejected archives."""
    archives = publication.archives.read()
    published_counts = archives.groupBy(*COUNTY_KEYS).agg(
        count_distinct("digest").alias("archives")
    )
    has_failed = ~col("status").isin("not_archive", COPY)
    rejected_counts = (
        publication.set_aside.read()
        .groupBy(*COUNTY_KEYS)
        .agg(count_if(has_failed).alias("rejected"))
    )
    current_archives = archives.join(
        publication.current.read(), [*COUNTY_KEYS, "file_id"], "left_semi"
    )
    return (
        enrich(
            current_archives.join(published_counts, COUNTY_KEYS),
            rejected_counts,
            COUNTY_KEYS,
        )
        .fillna({"rejected": 0})
        .select(
            *COUNTY_KEYS,
            "archives",
            "rejected",
            "file_id",
            "extract_time",
            *TOTALS,
            "label",
        )
    )
