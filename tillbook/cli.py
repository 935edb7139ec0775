"""Command-line interface: ``python -m tillbook <command> ...``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import archive, backfill, database_sync, migration, refresh, repair
from tillbook.jobs.export import StoreExport
from tillbook.jobs.lookups import ReportIndex
from tillbook.jobs.warehouse import Warehouse
from tillbook.session import build_session
from tillbook.sources.database import OrderDatabase
from tillbook.sources.folders import Folder
from tillbook.sources.publication import find_publications
from tillbook.sources.snapshot import SourceSnapshot
from tillbook.sources.tables import Sources
from tillbook.streaming.feed import Feed
from tillbook.streaming.report import upsert_orders

_QUERY_PACKAGES = ("plans", "jobs", "audits", "analytics", "streaming", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillbook.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_sources(folder: str) -> Sources:
    return Sources.from_folder(build_session(), folder)


def _open_warehouse(folder: str) -> Warehouse:
    return Warehouse(build_session(), folder)


def _list() -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _query(name: str, source: str, output: str | None) -> None:
    """Run a built-in query and show its first rows or write the full result to Parquet."""
    query = discover_queries().get(name)
    if query is None:
        raise SystemExit(f"there is no query named {name}; 'list' shows the names")
    df = query(build_session(), source)
    if output is None:
        df.show()
    else:
        df.write.parquet(output)


def _snapshot(source: str, target: str) -> None:
    """Snapshot the source tables and print the snapshot path."""
    snapshot = SourceSnapshot(build_session(), target)
    snapshot.load(_load_sources(source))
    print(snapshot.current_folder().path)


def _migrate(source: str, warehouse: str) -> None:
    """Set up a warehouse from the stored report in the legacy schema."""
    migration.migrate(
        _open_warehouse(warehouse), _load_sources(source)["stored_report"]
    )


def _fill(source: str, warehouse: str) -> None:
    """Backfill the two columns added by the migration."""
    migration.fill_added_columns(_load_sources(source), _open_warehouse(warehouse))


def _refresh(source: str, warehouse: str, mode: str, day: date | None) -> None:
    """Refresh the report and show what changed."""
    target = _open_warehouse(warehouse)
    version = refresh.refresh(_load_sources(source), target, mode, day)
    refresh.refresh_counts(target.report, version).show()
    target.report.compact_if_costly()


def _sync(
    url: str, login: Path | None, warehouse: str, mode: str, day: date | None
) -> None:
    """Copy the sources from the order database, refresh the report and write it back."""
    spark = build_session()
    database = OrderDatabase(
        spark, url, json.loads(login.read_text()) if login else None
    )
    snapshot = SourceSnapshot(spark, f"{warehouse}/sources")
    database_sync.sync(database, snapshot, _open_warehouse(warehouse), mode, day)


def _follow(source: str, feed: str, warehouse: str, every: str | None) -> None:
    """Upsert orders from a streaming feed into the report."""
    order_feed = Feed(build_session(), feed)
    state_path = f"{warehouse}/order_stream"
    stream = upsert_orders(
        _load_sources(source),
        order_feed,
        _open_warehouse(warehouse).report,
        state_path,
        every,
    )
    stream.awaitTermination()


def _catch_up(source: str, warehouse: str, first: date, last: date) -> None:
    """Refresh all unprocessed days in a date range in a single merge."""
    backfill.catch_up(_load_sources(source), _open_warehouse(warehouse), first, last)


def _backfill(source: str, warehouse: str, first: date, last: date) -> None:
    """Refresh each day in a date range sequentially, resuming an interrupted backfill."""
    backfill.backfill(_load_sources(source), _open_warehouse(warehouse), first, last)


def _recost(source: str, warehouse: str) -> None:
    """Rebuild the orders with late-arriving vendor invoices."""
    repair.recost_late_invoices(
        _load_sources(source), _open_warehouse(warehouse).report
    )


def _repair(source: str, warehouse: str) -> None:
    """Rebuild the orders whose stored rows differ from a recomputed report."""
    repair.repair_drift(_load_sources(source), _open_warehouse(warehouse).report)


def _archive(source: str, warehouse: str) -> None:
    """Move the rows of purged orders to the archive."""
    archive.archive_purged(
        _load_sources(source)["customer_order"], _open_warehouse(warehouse)
    )


def _export(warehouse: str, target: str) -> None:
    """Export the report as CSV files by store and month and print the output path."""
    print(
        StoreExport(build_session(), target).write(
            _open_warehouse(warehouse).report.read()
        )
    )


def _index(warehouse: str, target: str) -> None:
    """Index the report for lookups by customer and by order."""
    ReportIndex(build_session(), target).build(_open_warehouse(warehouse).report.read())


def _compact(warehouse: str) -> None:
    """Compact all merges into the report's data files to speed up reads."""
    _open_warehouse(warehouse).report.compact()


def _unused(warehouse: str, keep: int | None) -> None:
    """List the folders in a warehouse or other target that no retained version references."""
    spark = build_session()
    unused_paths = StoreExport(spark, warehouse).unused_folders()
    for publication in find_publications(Folder(spark, warehouse)):
        unused_paths += publication.unused_folders(keep)
    for path in unused_paths:
        print(path)


_COMMANDS = {
    "list": _list,
    "query": _query,
    "snapshot": _snapshot,
    "migrate": _migrate,
    "fill": _fill,
    "refresh": _refresh,
    "sync": _sync,
    "follow": _follow,
    "catch-up": _catch_up,
    "backfill": _backfill,
    "recost": _recost,
    "repair": _repair,
    "archive": _archive,
    "export": _export,
    "index": _index,
    "compact": _compact,
    "unused": _unused,
}

# Each command accepts the options that match its handler's parameter names.
_OPTIONS = {
    "name": {"required": True, "help": "name of the query"},
    "source": {
        "required": True,
        "help": "folder with the source tables as <table>.parquet",
    },
    "warehouse": {"required": True, "help": "folder in which the report is kept"},
    "target": {"required": True, "help": "folder to publish into"},
    "url": {"required": True, "help": "JDBC address of the order database"},
    "login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "feed": {
        "required": True,
        "help": "folder in whose customer_order/ new orders arrive",
    },
    "every": {"help": "keep running and look for input this often, such as '1 minute'"},
    "output": {"help": "new folder for the result as Parquet"},
    "mode": {
        "choices": (refresh.INCREMENTAL, refresh.FULL),
        "default": refresh.INCREMENTAL,
        "help": "Y: orders modified on the business day (default); N: all orders",
    },
    "day": {"type": date.fromisoformat, "help": "business day, yesterday by default"},
    "first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first business day",
    },
    "last": {"required": True, "type": date.fromisoformat, "help": "last business day"},
    "keep": {"type": int, "help": "number of versions to keep, all by default"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="The end-of-day order report."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in inspect.signature(handler).parameters:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = vars(parser.parse_args(argv))
    _COMMANDS[options.pop("command")](**options)
