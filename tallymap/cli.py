"""Publish turnout maps from election extracts, or run one of the reports on them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tallymap.election import (
    ARCHIVE_KEYS,
    COUNTY_KEYS,
    DELIVERY_KEYS,
    SHAPE_DECIMALS,
    SHAPE_TOLERANCE,
)
from tallymap.operators.names import load_rules
from tallymap.plans.history.drift import RUN
from tallymap.plans.history.exchange import export_history, import_history
from tallymap.plans.history.review import AUDIT_COUNTS
from tallymap.plans.ingest.archives import OK
from tallymap.plans.ingest.published_layers import load_precinct_layers
from tallymap.plans.publishing.backfill import backfill
from tallymap.plans.publishing.first_run import first_run, with_first_run_tables
from tallymap.plans.publishing.loose_extracts import layers_from_extracts
from tallymap.plans.publishing.publication import MapInputs, Publication
from tallymap.plans.publishing.refresh import refresh
from tallymap.plans.publishing.summaries import Summaries
from tallymap.session import get_session
from tallymap.sinks.versioned import publish, read_current
from tallymap.sources.binary_files import list_county_files, read_county_files
from tallymap.sources.tables import read_table, read_table_if_present
from tallymap.staging import staging_scope
from tallymap.streaming.batches import run_available_now
from tallymap.streaming.inbox import summarize_inbox, watch_inbox, watch_inbox_folder

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_CHARS = 40
# Variable names the map page expects for the precinct and vote center layers.
PAGE_VARIABLES = {"precinct_variable": "la", "site_variable": "vc"}

_QUERY_DOMAINS = (
    "precincts",
    "sites",
    "history",
    "boundaries",
    "access",
    "ingest",
    "publishing",
    "models",
)
_QUERY_MODULES = [
    *[f"tallymap.plans.{domain}.queries" for domain in _QUERY_DOMAINS],
    "tallymap.streaming.queries",
]


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public queries that run on a table directory, keyed by name."""
    return {
        name: function
        for module in map(import_module, _QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    spark = get_session(args.master, dict(args.conf))
    with staging_scope(spark):
        return args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--out", required=True, help="folder to publish in")
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )

    tables_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    tables_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet"
    )

    layer_parser = argparse.ArgumentParser(add_help=False, parents=[tables_parser])
    layer_parser.add_argument(
        "--tolerance",
        type=float,
        default=SHAPE_TOLERANCE,
        help="in degrees; 0 keeps all vertices",
    )
    layer_parser.add_argument(
        "--decimals", type=int, default=SHAPE_DECIMALS, help="0 keeps all digits"
    )
    layer_parser.add_argument(
        "--scripts",
        action="store_true",
        help="write the layers as scripts for the map page",
    )

    inbox_parser = argparse.ArgumentParser(add_help=False, parents=[layer_parser])
    inbox_parser.add_argument(
        "--inbox",
        help="archives in county_id=<n> folders, instead of the inbox_files table",
    )

    update_parser = argparse.ArgumentParser(add_help=False, parents=[inbox_parser])
    update_parser.add_argument(
        "--history",
        help="CSV summaries in county_id=<n> folders, instead of the run_history table",
    )
    update_parser.add_argument(
        "--shapes",
        help="the table that shrink_boundaries stored, to use instead of reducing again",
    )

    parser = argparse.ArgumentParser(prog="tallymap", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., int], parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("refresh", _refresh, update_parser).add_argument(
        "--summaries",
        help="folder of county_id=<n>/summary.csv to take the earlier runs from and to extend",
    )
    add_command("backfill", _backfill, update_parser)
    add_command("watch", _watch, update_parser).add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    add_command("first-run", _first_run, inbox_parser).add_argument(
        "--map-files",
        help="raw map files in county_id=<n> folders, instead of the static_files table",
    )
    add_command("layers", _layers, layer_parser).add_argument(
        "extracts", help="CSV files in county_id=<n>/snapshot=<n> folders"
    )
    add_command("import-layers", _import_layers, common_parser).add_argument(
        "layers", help="in county_id=<n>/snapshot=<n> folders"
    )
    add_command("export-history", _export_history, tables_parser).add_argument(
        "map", help="the folder of the published map"
    )
    add_command("run", _run, tables_parser).add_argument(
        "query", choices=get_named_queries(), metavar="query"
    )
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish each county's newest archive. Exits with 1 if any was rejected or there was none."""
    summaries = Summaries(spark, args.summaries, args.out) if args.summaries else None
    previous_runs_df = (
        summaries.earlier_runs()
        if summaries and not args.history
        else _read_run_history(spark, args)
    )
    report_df = refresh(
        _read_inbox(spark, args),
        _load_inputs(spark, args),
        previous_runs_df,
        args.out,
        summaries,
    )
    publication = Publication(spark, args.out)
    audits_df = publication.archives.read().join(report_df, ARCHIVE_KEYS, "left_semi")
    runs_df = publication.history.read().join(report_df, ARCHIVE_KEYS, "left_semi")
    _show("Counties", report_df.orderBy(*COUNTY_KEYS))
    _show(
        "Dropped precincts and unmatched vote centers",
        audits_df.select(*COUNTY_KEYS, *AUDIT_COUNTS).orderBy(*COUNTY_KEYS),
    )
    _show(
        "Warnings",
        publication.warnings.read()
        .join(runs_df, RUN, "left_semi")
        .orderBy(*COUNTY_KEYS),
    )
    _show(
        "Current layers",
        publication.current_files().orderBy(*COUNTY_KEYS, "layer", "path"),
        truncate=False,
    )
    statuses = (
        report_df.filter(col("file_id").isNotNull())
        .agg(collect_set("status"))
        .first()[0]
    )
    return 0 if statuses == [OK] else 1


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish all pending archives and order the history by extract time."""
    history_df = backfill(
        _read_inbox(spark, args),
        _load_inputs(spark, args),
        args.out,
        _read_run_history(spark, args),
    )
    _show("Archives", history_df.orderBy(*COUNTY_KEYS, "seq"))
    _show("Set aside", Publication(spark, args.out).set_aside.read())
    return 0


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish archives as they arrive."""
    watch_fn, source = (
        (watch_inbox_folder, args.inbox) if args.inbox else (watch_inbox, args.tables)
    )
    writer = watch_fn(
        source, _load_inputs(spark, args), _read_run_history(spark, args), args.out
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
    _show(
        "Counties", summarize_inbox(Publication(spark, args.out)).orderBy(*COUNTY_KEYS)
    )
    return 0


def _first_run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bootstrap new counties from their raw map files. Later runs with the same output folder reuse the decoded files."""
    map_files_dir = args.map_files
    files_df = (
        read_county_files(spark, map_files_dir)
        if map_files_dir
        else read_table(spark, args.tables, "static_files")
    )
    counties_df = read_table(spark, args.tables, "counties")
    rules = load_rules(read_table_if_present(spark, args.tables, "name_rules"))
    features_df = first_run(
        files_df,
        _read_inbox(spark, args),
        counties_df,
        rules,
        args.out,
        **_layer_options(args),
    )
    _show(
        "Features",
        features_df.groupBy(*COUNTY_KEYS, "layer")
        .count()
        .orderBy(*COUNTY_KEYS, "layer"),
    )
    _show("Skipped", read_current(spark, f"{args.out}/skipped_counties"))
    return 0


def _layers(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the precinct and vote center layers for each delivery from standalone CSV extracts."""
    inputs = MapInputs.from_tables(spark, args.tables, **_layer_options(args))
    features_df = layers_from_extracts(args.extracts, inputs, args.out)
    _show(
        "Features",
        features_df.groupBy(*DELIVERY_KEYS, "layer")
        .count()
        .orderBy(*DELIVERY_KEYS, "layer"),
    )
    _show("Not built", read_current(spark, f"{args.out}/not_built"))
    return 0


def _import_layers(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load published precinct layers into a table of counts and shapes."""
    _show(
        "Totals",
        load_precinct_layers(spark, args.layers, args.out)
        .filter("is_total")
        .orderBy(*DELIVERY_KEYS),
    )
    _show("Invalid", read_current(spark, f"{args.out}/invalid_layers"), truncate=False)
    return 0


def _export_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the whole run history of a published map as one CSV summary per county."""
    export_history(
        Publication(spark, args.map).history.read(),
        read_table(spark, args.tables, "counties"),
        args.out,
    )
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a query and save its rows to the 'result' folder. Files written by the query itself go to 'output'."""
    query = get_named_queries()[args.query]
    options = (
        {"out": f"{args.out}/output"}
        if "out" in inspect.signature(query).parameters
        else {}
    )
    _show(
        args.query, publish(query(spark, args.tables, **options), f"{args.out}/result")
    )
    return 0


def _read_inbox(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        list_county_files(spark, args.inbox)
        if args.inbox
        else read_table(spark, args.tables, "inbox_files")
    )


def _read_run_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.history:
        return import_history(list_county_files(spark, args.history))
    return read_table_if_present(spark, args.tables, "run_history")


def _layer_options(args: argparse.Namespace) -> dict:
    return {
        "tolerance": args.tolerance,
        "decimals": args.decimals,
        **(PAGE_VARIABLES if args.scripts else {}),
    }


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> MapInputs:
    reduced_shapes_df = read_current(spark, args.shapes) if args.shapes else None
    inputs = MapInputs.from_tables(
        spark, args.tables, reduced_shapes=reduced_shapes_df, **_layer_options(args)
    )
    return with_first_run_tables(inputs, args.out)


def _show(title: str, df: DataFrame, truncate: bool = True) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=truncate and MAX_DISPLAY_CHARS)
