"""Command-line interface: ``python -m pitchledger <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from pitchledger.jobs.adhoc import run_statements
from pitchledger.jobs.catalog import all_jobs
from pitchledger.jobs.reports import save_reports
from pitchledger.plans.reports import REPORTS
from pitchledger.refresh import Refresh, StrictRefresh
from pitchledger.refresh.mirror import mirror_refresh, start_from_database
from pitchledger.refresh.publish import export_output
from pitchledger.schema import TABLES
from pitchledger.session import build_session
from pitchledger.sources.applied import LateDelivery
from pitchledger.sources.database import Database
from pitchledger.sources.deliveries import CsvInbox, DataFolder, IncompleteDelivery
from pitchledger.sources.published import PublishedFolder
from pitchledger.sources.store import TableStore
from pitchledger.streaming.markers import refresh_on_markers
from pitchledger.streaming.runner import POLL_SECONDS, start_live_table
from pitchledger.streaming.upserts import DeliveredRows

_TABLES = {table.name: table for table in TABLES}
# Maps each ``run`` option to the corresponding job parameter.
_JOB_PARAMETERS = {
    "store": "store_dir",
    "output": "out_dir",
    "publish": "target_dir",
    "url": "url",
    "as_of": "as_of",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(spark or build_session(options.master), options)
    except (IncompleteDelivery, LateDelivery) as exc:
        raise SystemExit(str(exc)) from exc


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply complete deliveries that are not yet in the store, then publish the outputs."""
    data = DataFolder(spark, options.data) if options.data else None
    source = CsvInbox(spark, options.inbox, opening=data) if options.inbox else data
    if source is None or (options.watch and not options.inbox):
        raise SystemExit("Give --inbox or --data; --watch needs --inbox")
    refresh_cls = StrictRefresh if options.strict else Refresh
    store = TableStore(spark, options.store)
    output = TableStore(spark, options.output)
    if options.from_database:
        start_from_database(_create_database(spark, options), store)
    settings = {
        "patch_output": not options.plain_output,
        "after_publish": partial(_export, spark, options),
    }
    job = refresh_cls(source, store, output, options.as_of, **settings)
    if options.watch:
        refresh_on_markers(
            job, source.marker_stream(), options.watch
        ).awaitTermination()
    else:
        print(f"Deliveries taken: {job.catch_up()}")


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert CSV files into one table as they arrive, without waiting for completion markers."""
    table = _TABLES[options.table]
    inbox = CsvInbox(spark, options.inbox)
    initial_df = (
        DataFolder(spark, options.data).opening_table(table) if options.data else None
    )
    live_table = DeliveredRows(table, initial_df)
    store = TableStore(spark, options.store)
    start_live_table(
        live_table, inbox.text_stream(table), store, options.watch
    ).awaitTermination()


def mark(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the completion marker for a delivery whose files are all in the inbox."""
    CsvInbox(spark, options.inbox).mark_complete(options.delivery, datetime.now())


def reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected league reports (all by default) on the published tables."""
    cleaned = TableStore(spark, options.output).read_all(
        table.cleaned_name for table in TABLES
    )
    read_table = dict(zip(TABLES, cleaned.values())).get
    results = TableStore(spark, options.results)
    names = options.names or list(REPORTS)
    save_reports(read_table, results, names, options.as_of or date.today()).show(
        truncate=False
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL scripts on the store and published tables, naming each result after its file."""
    statements = {path.stem: path.read_text(encoding="utf-8") for path in options.files}
    stores = (
        TableStore(spark, path)
        for path in (options.store, options.output, options.results)
    )
    run_statements(statements, *stores, options.as_of or date.today()).show(
        truncate=False
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export outputs to a directory under fixed names, or all tables to a relational database."""
    if not (options.publish or options.url):
        raise SystemExit("Give --publish or --url")
    _export(spark, options)


def tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a store's table directories, or its unused directories."""
    store = TableStore(spark, options.store)
    if options.unused:
        print(*store.unused_folders(), sep="\n")
        return
    for name, files in sorted(store.latest().tables.items()):
        print(name, *files.folders, *files.patches, sep="\t")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job on a data directory and show its result, optionally saving it."""
    name, job = options.job, all_jobs()[options.job]
    provided = {
        option: value
        for option in _JOB_PARAMETERS
        if (value := getattr(options, option))
    }
    for option in provided:
        if _JOB_PARAMETERS[option] not in inspect.signature(job).parameters:
            raise SystemExit(f"{name} does not take --{option.replace('_', '-')}")
    result = job(
        spark, options.data, **{_JOB_PARAMETERS[key]: provided[key] for key in provided}
    )
    if options.results:
        result = TableStore(spark, options.results).replace(**{name: result}).read(name)
    result.show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    output = TableStore(spark, options.output)
    if options.publish:
        export_output(output, PublishedFolder(spark, options.publish))
    if options.url:
        mirror_refresh(
            _create_database(spark, options), TableStore(spark, options.store), output
        )


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    if not options.url:
        raise SystemExit("Give the database as --url")
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(spark, options.url, properties)


_SHARED_OPTIONS = {
    "data": {"help": "folder of Parquet tables: stored tables, feeds and markers"},
    "inbox": {"help": "folder with one subfolder of CSV files per delivery"},
    "store": {"help": "table store of the raw tables and the audit trail"},
    "output": {"help": "table store of the cleaned tables and final_view"},
    "results": {"help": "table store in which results are saved"},
    "as-of": {
        "help": "day on which ages are measured, as yyyy-mm-dd",
        "type": date.fromisoformat,
    },
    "publish": {
        "help": "folder that gets the outputs as plain Parquet and CSV under fixed names"
    },
    "url": {"help": "JDBC URL of a database that gets all tables"},
    "properties": {"help": "JSON file of connection properties", "type": Path},
    "watch": {
        "help": f"keep running, and look for new files this often (default {POLL_SECONDS})",
        "nargs": "?",
        "type": float,
        "const": POLL_SECONDS,
        "metavar": "SECONDS",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchledger")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    subparsers = parser.add_subparsers(required=True)

    def add(
        command: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in (*required, *optional):
            subparser.add_argument(
                f"--{name}", required=name in required, **_SHARED_OPTIONS[name]
            )
        return subparser

    exports = ["publish", "url", "properties"]
    subparser = add(
        refresh, ["store", "output"], ["inbox", "data", "as-of", "watch", *exports]
    )
    for flag, help_text in {
        "--strict": "turn down unreadable deliveries",
        "--plain-output": "rewrite the cleaned tables in each run, do not patch them",
        "--from-database": "start a new store from the tables at --url",
    }.items():
        subparser.add_argument(flag, action="store_true", help=help_text)
    add(follow, ["inbox", "store"], ["data", "watch"]).add_argument(
        "table", choices=_TABLES
    )
    add(mark, ["inbox"]).add_argument("delivery", type=int)
    add(reports, ["output", "results"], ["as-of"]).add_argument("names", nargs="*")
    add(sql, ["store", "output", "results"], ["as-of"]).add_argument(
        "files", nargs="+", type=Path
    )
    add(export, ["store", "output"], exports)
    add(tables, ["store"]).add_argument("--unused", action="store_true")
    subparser = add(
        run, ["data"], ["store", "output", "results", "as-of", "publish", "url"]
    )
    jobs = all_jobs()
    subparser.add_argument("job", choices=jobs, metavar="job")
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {fn.__doc__.splitlines()[0]}" for name, fn in jobs.items()
    )
    return parser
