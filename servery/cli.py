"""The command line: `python -m servery <command> --store <folder> ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from servery.catalog.addresses import load_addresses
from servery.catalog.edits import apply_edits, insert_new_rows
from servery.catalog.initial_load import build_dimension_members, publish_catalog
from servery.catalog.menu_document import write_menu_document
from servery.catalog.outbox import forward, publish
from servery.model.tables import COMMAND_COLUMNS, Table
from servery.plans import (
    audits,
    catalog_listings,
    dimension_snapshots,
    predictions,
    sales_reports,
    staff_reports,
    visit_reports,
)
from servery.session import build_session
from servery.sources.export import Export
from servery.sources.inbox import CHANGE_FILES, SNAPSHOT_FILES, read_files
from servery.sources.store import Store
from servery.sources.upkeep import compact, superseded_folders
from servery.sql_views import VIEW_NAMES, register_views
from servery.streaming.loading import start_loader
from servery.streaming.triggers import DEFAULT_INTERVAL
from servery.warehouse.event_folder import process_event_files
from servery.warehouse.install import install
from servery.warehouse.loader import run_load
from servery.warehouse.repairing import repair
from servery.warehouse.syncing import sync_dimensions

_REPORT_MODULES = (
    audits,
    catalog_listings,
    dimension_snapshots,
    predictions,
    sales_reports,
    staff_reports,
    visit_reports,
)
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _REPORT_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, on the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("servery").setLevel(logging.INFO)
    options.run(
        Store(spark or build_session(), options.store, options.export, options.buckets),
        options,
    )


def _install(store: Store, _: argparse.Namespace) -> None:
    """Write the calendar and all dimensions, adding missing reserved members."""
    print(f"added {len(install(store))} reserved members")


def _repair(store: Store, _: argparse.Namespace) -> None:
    """Remove twice-loaded facts, point dangling keys at the unknown member and end overlapping versions."""
    repair(store)
    store["repairs"].groupBy("source", "action").count().show(truncate=False)


def _addresses(store: Store, options: argparse.Namespace) -> None:
    """Load countries and the addresses of employees, setting faulty rows aside."""
    given = Export(store.spark, options.folder)
    load_addresses(store, given.dataset("countries"), given.dataset("addresses"))


def _edit(store: Store, options: argparse.Namespace) -> None:
    """Apply edit commands to the catalogue and log their change events."""
    commands = read_files(store.spark, Table(COMMAND_COLUMNS), options.commands)
    if options.new_ids:
        insert_new_rows(store, commands)
    else:
        apply_edits(store, commands, in_call_order=not options.independent)


def _publish(store: Store, options: argparse.Namespace) -> None:
    """Move the outbox to the change feed."""
    if options.everything:
        publish_catalog(store, store, options.at)
    else:
        publish(store, options.at, coalesce=options.net)
    if options.to:
        forward(store, options.to)


def _menu(store: Store, options: argparse.Namespace) -> None:
    """Write the menu document and print the folder with its pieces."""
    write_menu_document(store, options.version, options.at)
    print(*store.folders("menu_document"))


def _load(store: Store, options: argparse.Namespace) -> None:
    """Apply the change feed, then load session snapshots."""
    changes = (
        read_files(store.spark, CHANGE_FILES, options.changes)
        if options.changes
        else None
    )
    if options.events:
        process_event_files(store, options.events)
    elif changes is None:
        changes = store["change_feed"]
    run_load(
        store,
        changes,
        (
            read_files(store.spark, SNAPSHOT_FILES, options.snapshots)
            if options.snapshots
            else None
        ),
    )


def _sync(store: Store, options: argparse.Namespace) -> None:
    """Bring the dimensions in step with the whole catalogue, for when change events were lost."""
    print(
        f"emitted {sync_dimensions(store, build_dimension_members(store), options.at).count()} events"
    )


def _follow(store: Store, options: argparse.Namespace) -> None:
    """Like load, but keep watching the folders."""
    checkpoint = f"{store.location}/_loader"
    start_loader(
        store, checkpoint, options.changes, options.snapshots, options.interval
    ).awaitTermination()


def _report(store: Store, options: argparse.Namespace) -> None:
    """Run a report or an audit."""
    job = REPORTS[options.name]
    parameters = inspect.signature(job).parameters
    settings = {
        name: _PARSERS[parameters[name].annotation](text) for name, text in options.set
    }
    _output_result(
        job(
            store.spark,
            store.location if store.commit.number else options.export,
            **settings,
        ),
        options,
    )


def _sql(store: Store, options: argparse.Namespace) -> None:
    """Run a query on the vw_ views."""
    register_views(
        store, [name for name in VIEW_NAMES if name in options.query.lower()]
    )
    _output_result(store.spark.sql(options.query), options)


def _compact(store: Store, _: argparse.Namespace) -> None:
    """Merge tables' small files, and print the folders that the store no longer reads."""
    compact(store)
    print(*superseded_folders(store), sep="\n")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="servery")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.add_argument("--store", required=True, help="the store's folder")
        sub.add_argument("--export", help="the export that a new store starts from")
        sub.add_argument(
            "--buckets",
            type=int,
            default=1,
            help="how many key buckets a new table starts with",
        )
        sub.set_defaults(run=run)
        return sub

    command(_install)
    command(_repair)
    command(_addresses).add_argument(
        "folder", help="holds the Parquet datasets countries and addresses"
    )

    edit = command(_edit)
    edit.add_argument("commands", help="Parquet files of edit commands")
    how = edit.add_mutually_exclusive_group()
    how.add_argument(
        "--independent",
        action="store_true",
        help="let each family see the others' tables as stored",
    )
    how.add_argument(
        "--new-ids",
        action="store_true",
        help="apply only the inserts, under generated ids",
    )

    publishing = command(_publish)
    menu = command(_menu)
    publishing.add_argument(
        "--everything",
        action="store_true",
        help="send the whole catalogue, not the outbox",
    )
    publishing.add_argument(
        "--net", action="store_true", help="send only each row's net change"
    )
    publishing.add_argument(
        "--to",
        metavar="INBOX",
        help="also deliver the events to a folder that a loader watches",
    )
    menu.add_argument(
        "--version",
        type=int,
        required=True,
        help="the document's number within its year",
    )
    for sub in (publishing, menu, command(_sync)):
        sub.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the time to stamp",
        )

    load, follow = command(_load), command(_follow)
    follow.add_argument("--interval", default=DEFAULT_INTERVAL)
    feed = load.add_mutually_exclusive_group()
    feed.add_argument(
        "--events", help="a folder with one bare JSON file per change event"
    )
    for sub in (feed, follow):
        sub.add_argument("--changes", help="a folder of JSON change files")
    for sub in (load, follow):
        sub.add_argument("--snapshots", help="a folder of Parquet session snapshots")

    report, sql = command(_report), command(_sql)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    report.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    sql.add_argument("query")
    for sub in (report, sql):
        sub.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )

    command(_compact)
    return parser
