"""Reconcile and repair procurement records."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotmend.exchange import RepairSettings
from lotmend.functions.text import LAYOUT_COMMAS, LAYOUT_LINES
from lotmend.jobs import (
    catalog,
    documents,
    lists,
    repairs,
    risk,
    snapshots,
    source_repair,
)
from lotmend.jobs.increments import LatestResults, MonthlyArchive, LatestResultsTables
from lotmend.jobs.transport import HttpTransport
from lotmend.operators.joins import DuplicateKey
from lotmend.plans import dispatch
from lotmend.queries import get_all_queries
from lotmend.schemas import DATABASE_TABLES, TABLE_SCHEMAS
from lotmend.session import build_session
from lotmend.sources.database import DatabaseTables
from lotmend.sources.stored import read_stored_table, write_table
from lotmend.sources.tables import FolderTables, SchemaMismatch, Tables
from lotmend.streaming import alerts, monitors, queue
from lotmend.streaming.base import read_stream

Arguments = argparse.Namespace

_MONITOR_CLASSES = {
    "last-messages": monitors.LastMessages,
    "distinct-messages": monitors.DistinctMessages,
    "hourly-traffic": monitors.HourlyTraffic,
    "unanswered-results": alerts.UnansweredResults,
    "retry-bursts": alerts.RetryBursts,
}


def _tables(spark: SparkSession, args: Arguments) -> Tables:
    if args.snapshot:
        return snapshots.load_latest_snapshot(spark, args.snapshot)
    return FolderTables(spark, args.tables, verify=True, columns=args.columns)


def _load_resend_tables(spark: SparkSession, args: Arguments) -> Tables:
    tables = _tables(spark, args)
    if args.latest_results:
        return LatestResultsTables(tables, LatestResults(spark, args.latest_results))
    return tables


def _get_database_tables(spark: SparkSession, args: Arguments) -> DatabaseTables | None:
    return DatabaseTables(spark, **args.database) if args.database else None


def _build_repair_settings(args: Arguments) -> RepairSettings:
    given = {
        field.name: getattr(args, field.name, None) for field in fields(RepairSettings)
    }
    return RepairSettings(
        **{name: value for name, value in given.items() if value is not None}
    )


def _load_requests(tables: Tables, args: Arguments) -> DataFrame:
    if args.requests is None:
        return tables["contract_requests"]
    numbers = lists.read_key_files(tables.spark, args.requests, LAYOUT_LINES)
    return numbers.select("pos", "value").toDF("request_pos", "contract_number")


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Copy the source tables into a new snapshot."""
    source = _get_database_tables(spark, args) or FolderTables(spark, args.tables)
    snapshots.take_snapshot(source, args.output, args.names).show(100, truncate=False)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Run the resend, dispatch and status jobs, and store their commands."""
    tables = _load_resend_tables(spark, args)
    repairs.run_repairs(
        _load_requests(tables, args),
        tables,
        args.output,
        args.jobs,
        _build_repair_settings(args),
    )
    if "resend" in args.jobs:
        repairs.report_resend(
            read_stored_table(spark, f"{args.output}/resend/outcomes"), args.output
        )


def apply_statuses(spark: SparkSession, args: Arguments) -> None:
    """Write the lots table with its stale statuses corrected."""
    tables = _tables(spark, args)
    repairs.apply_status_repairs(
        tables["lots"], tables, args.output, _build_repair_settings(args)
    )


def resend_complaints(spark: SparkSession, args: Arguments) -> None:
    """Store resend commands for the lots whose advance drew a complaint."""
    repairs.resend_complaints(
        _load_resend_tables(spark, args), args.output, _build_repair_settings(args)
    )


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Send the stored commands that have not been delivered."""
    transport = HttpTransport(**args.transport)
    repairs.deliver_pending(spark, transport, args.output, args.connections, args.waves)


def create_documents(spark: SparkSession, args: Arguments) -> None:
    """Add a document row for each contract that lacks a usable one."""
    tables = _tables(spark, args)
    documents.create_missing_documents(
        tables["contracts"],
        tables["contract_documents"],
        args.output,
        _get_database_tables(spark, args),
    )


def repair_source(spark: SparkSession, args: Arguments) -> None:
    """Write lots and documents, repaired, in the source's own column names and types."""
    source_repair.repair_source(
        _tables(spark, args), args.output, _build_repair_settings(args)
    )


def load_log(spark: SparkSession, args: Arguments) -> None:
    """Bring the monthly archive and the table of newest results up to date."""
    history = _tables(spark, args)["lot_history"]
    MonthlyArchive(spark, f"{args.output}/archive").catch_up(history, args.increments)
    latest = LatestResults(spark, f"{args.output}/latest_results")
    latest.catch_up(history, args.increments)
    latest.table.compact()


def train_risk(spark: SparkSession, args: Arguments) -> None:
    """Train the model of rejections and measure it on later verdicts."""
    history = _tables(spark, args)["lot_history"]
    risk.train_and_score(
        history, args.output, args.cutoff, _build_repair_settings(args)
    )


def score_risk(spark: SparkSession, args: Arguments) -> None:
    """Score each lot's newest result with the model that train-risk stored."""
    history = _tables(spark, args)["lot_history"]
    risk.score_latest_results(history, args.output, _build_repair_settings(args))


def reorder_features(spark: SparkSession, args: Arguments) -> None:
    """Order features by name lists, and write the report."""
    tables = _tables(spark, args)
    name_lists = [
        catalog.NameList(path, int(group), title) for path, group, title in args.list
    ]
    files = (
        catalog.read_name_lists(spark, name_lists)
        if name_lists
        else tables["feature_files"]
    )
    catalog.reorder_features(
        tables["features"], files, args.output, _get_database_tables(spark, args)
    )
    catalog.report_feature_order(tables["features"], files, args.output)


def validate_rules(spark: SparkSession, args: Arguments) -> None:
    """Check the certificate rules against the catalogue."""
    tables = _tables(spark, args)
    catalog.validate_rules(
        tables["feature_rules"], tables["feature_catalog"], args.output
    )


def compare_lists(spark: SparkSession, args: Arguments) -> None:
    """Write what each of two key files has and the other lacks."""
    pair = lists.ListPairs.from_files(spark, args.first, args.second, args.layout)
    lists.only_in_first(pair, args.output).counts.show()
    lists.only_in_second(pair, args.output).counts.show()


def format_lists(spark: SparkSession, args: Arguments) -> None:
    """Write key files as comma-separated records."""
    lists.format_files(spark, args.files, args.layout, args.output)


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the log files that land in a folder."""
    _MONITOR_CLASSES[args.name](spark, args.output).run(
        read_stream(spark, args.landing), args.every
    )


def alert(spark: SparkSession, args: Arguments) -> None:
    """Raise alerts for the rejections in the log files that land in a folder."""
    tables = _tables(spark, args)
    job = alerts.RejectionAlerts(
        spark, args.output, tables["contracts"], tables["lots"]
    )
    job.run(read_stream(spark, args.landing), args.every)


def drain_queue(spark: SparkSession, args: Arguments) -> None:
    """Find the waiting lots of the dispatch requests that land in a folder."""
    tables = _tables(spark, args)
    waiting = dispatch.get_dispatchable_contracts(
        tables["contracts"], tables["lots"], tables["deals"]
    )
    outbox = repairs.outbox_in(spark, args.output)
    consumer = queue.DispatchConsumer(spark, args.output, waiting, outbox)
    consumer.run(queue.read_queue(spark, args.landing), args.every)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run any query on a folder of tables, and store its result."""
    write_table(get_all_queries()[args.name](spark, args.tables), args.output).show()


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotmend", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., None], reads_tables: bool = True
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("--output", required=True, help="the job's output folder")
        if reads_tables:
            source = sub.add_mutually_exclusive_group(required=True)
            source.add_argument("--tables", help="a folder of NAME.parquet tables")
            source.add_argument(
                "--snapshot", help="the output folder of the snapshot command"
            )
            sub.add_argument(
                "--columns",
                type=_json_file,
                help="a JSON file of the tables' own column names",
            )
        return sub

    def command_with_links(run: Callable[..., None]) -> argparse.ArgumentParser:
        sub = command(run)
        sub.add_argument(
            "--link-base", required=True, help="where contract files are downloaded"
        )
        return sub

    def resending_command(run: Callable[..., None]) -> argparse.ArgumentParser:
        sub = command_with_links(run)
        sub.add_argument(
            "--latest-results", help="take requests from this table of load-log"
        )
        return sub

    sub = command(snapshot, reads_tables=False)
    origin = sub.add_mutually_exclusive_group(required=True)
    origin.add_argument("--tables", help="a folder of NAME.parquet tables")
    origin.add_argument(
        "--database", type=_json_file, help="a JSON file of JDBC settings"
    )
    sub.add_argument(
        "--names", nargs="+", choices=TABLE_SCHEMAS, default=DATABASE_TABLES
    )

    sub = resending_command(repair)
    sub.add_argument("--requests", help="a text file with one contract number per line")
    sub.add_argument(
        "--jobs", nargs="+", choices=repairs.JOB_NAMES, default=repairs.JOB_NAMES
    )
    sub.add_argument("--status-since", type=datetime.fromisoformat)
    for run in (apply_statuses, repair_source):
        command(run).add_argument("--status-since", type=datetime.fromisoformat)

    sub = resending_command(resend_complaints)
    sub.add_argument("--complaints-since", type=datetime.fromisoformat)
    sub.add_argument("--complaint-term")

    sub = command(deliver, reads_tables=False)
    sub.add_argument(
        "--transport",
        required=True,
        type=_json_file,
        help="a JSON file of endpoints and headers",
    )
    sub.add_argument(
        "--connections", type=int, default=8, help="how many tasks send at once"
    )
    sub.add_argument(
        "--waves", type=int, default=1, help="how often the ledger is written"
    )

    command(load_log).add_argument("--increments", type=int, default=3)
    sub = command_with_links(train_risk)
    sub.add_argument(
        "--cutoff", type=datetime.fromisoformat, default=risk.DEFAULT_CUTOFF
    )
    command_with_links(score_risk)

    command(validate_rules)
    reorder = command(reorder_features)
    reorder.add_argument(
        "--list",
        nargs=3,
        action="append",
        default=[],
        metavar=("FILE", "GROUP", "TITLE"),
    )
    for sub in (reorder, command(create_documents)):
        sub.add_argument(
            "--apply-to",
            dest="database",
            type=_json_file,
            help="also change the database that this JSON file of JDBC settings names",
        )

    compare = command(compare_lists, False)
    formats = command(format_lists, False)
    compare.add_argument("first")
    compare.add_argument("second")
    formats.add_argument("files", nargs="+")
    for sub in (compare, formats):
        sub.add_argument(
            "--layout", choices=(LAYOUT_LINES, LAYOUT_COMMAS), default=LAYOUT_LINES
        )

    monitoring = command(monitor, reads_tables=False)
    monitoring.add_argument("name", choices=_MONITOR_CLASSES)
    for sub in (monitoring, command(alert), command(drain_queue)):
        sub.add_argument(
            "--landing", required=True, help="the folder in which Parquet files land"
        )
        sub.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    sub = command(query, reads_tables=False)
    queries = get_all_queries()
    sub.epilog = "\n".join(
        f"{name:30} {function.__doc__}" for name, function in queries.items()
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.add_argument("name", choices=queries, metavar="NAME")
    sub.add_argument("--tables", required=True, help="a folder of NAME.parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and cluster settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lotmend").setLevel(logging.INFO)
    spark = build_session()
    if spark.sparkContext.getCheckpointDir() is None:
        # Executors write to the output folder, so all of them can reach it.
        spark.sparkContext.setCheckpointDir(f"{args.output}/work")
    try:
        args.run(spark, args)
    except (SchemaMismatch, DuplicateKey, FileNotFoundError) as refusal:
        raise SystemExit(f"lotmend: {refusal}") from refusal
