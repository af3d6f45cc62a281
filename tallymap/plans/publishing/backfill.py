"""Backfill: publish all pending archives and order the history by extract time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymap.election import ARCHIVE_KEYS, COUNTY_KEYS
from tallymap.operators.joins import semi_join, filter_by_keys
from tallymap.operators.quality import find_unmatched_rows
from tallymap.operators.reshape import union_by_name
from tallymap.operators.sequences import get_latest_records
from tallymap.plans.history.drift import with_changes
from tallymap.plans.ingest.archives import with_copy_of
from tallymap.plans.publishing.publication import TOTALS, MapInputs, Publication
from tallymap.sources.tables import SCHEMAS, empty_table
from tallymap.staging import stage

EXTRACT_ORDER = ["extract_time", "modified_at", "file_id"]


def get_distinct_archives(publication: Publication) -> DataFrame:
    """Deduplicate the published archives by content, keeping the lowest id even if it arrived later."""
    return with_copy_of(publication.archives.read()).filter(col("copy_of").isNull())


def find_pending_files(inbox_files: DataFrame, publication: Publication) -> DataFrame:
    """Return the keys of files that are neither published nor quarantined, without reading their contents."""
    processed_files = union_by_name(
        publication.archives.read(), publication.set_aside.read()
    )
    return find_unmatched_rows(
        inbox_files.select(*ARCHIVE_KEYS), processed_files, ARCHIVE_KEYS
    )


def run_backfill(
    inbox_files: DataFrame,
    inputs: MapInputs,
    previous_runs: DataFrame,
    publication: Publication,
) -> None:
    """Publish pending files and mark the latest extract of each county in the inbox as current.

    The result depends only on which files have been seen, regardless of arrival order, batching or restarts.
    """
    pending_files = stage(find_pending_files(inbox_files, publication))
    if not pending_files.isEmpty():
        publication.publish(
            filter_by_keys(inbox_files, pending_files, ARCHIVE_KEYS),
            inputs,
            skip_copies=True,
        )
    archives = stage(
        semi_join(get_distinct_archives(publication), inbox_files, COUNTY_KEYS)
    )
    publication.record(
        archives,
        EXTRACT_ORDER,
        previous_runs,
        get_latest_records(archives, COUNTY_KEYS, EXTRACT_ORDER),
    )


def backfill(
    inbox_files: DataFrame,
    inputs: MapInputs,
    out: str,
    previous_runs: DataFrame | None = None,
) -> DataFrame:
    """Publish the whole inbox to ``out`` and return the history rows for its archives.

    A late-arriving archive is inserted into the history by extract time and does not become current.
    """
    spark = inbox_files.sparkSession
    publication = Publication(spark, out)
    if previous_runs is None:
        previous_runs = empty_table(spark, SCHEMAS["run_history"])
    run_backfill(inbox_files, inputs, previous_runs, publication)
    shape_counts = publication.archives.read().select(
        *ARCHIVE_KEYS, "shapes_with_turnout"
    )
    return (
        with_changes(publication.history.read())
        .join(shape_counts, ARCHIVE_KEYS)
        .withColumnsRenamed({"run_no": "seq", "is_latest": "is_current"})
        .select(
            "file_id",
            *COUNTY_KEYS,
            "seq",
            "extract_time",
            *TOTALS,
            "votes_change",
            "shapes_with_turnout",
            "is_current"
        )
    )
