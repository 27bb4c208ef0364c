"""Command-line interface: ``python -m cohortflow <command>``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs import loading, reports
from cohortflow.jobs.warehouse import Warehouse
from cohortflow.lifecycle import CHURN_AS_OF
from cohortflow.plans.catalog import TOPICS, all_queries, topic_queries
from cohortflow.session import build_session
from cohortflow.sources.csv_files import FILES_PER_BATCH, CsvInbox
from cohortflow.sources.database import DatabaseTable
from cohortflow.sources.datasets import read_event_feed, read_raw_events
from cohortflow.sources.feed import stream_deliveries
from cohortflow.streaming.alerts import ChurnAlerts, UnverifiedSignups
from cohortflow.streaming.counts import CohortRetention, FunnelCounts, HourlyEvents
from cohortflow.streaming.ingest import CsvLanding, LiveFacts
from cohortflow.streaming.sessions import LiveSessions
from cohortflow.streaming.users import SignupConversions, UserState

STREAMS = {
    "csv-landing": CsvLanding,
    "facts": LiveFacts,
    "user-state": UserState,
    "funnel-counts": FunnelCounts,
    "hourly-events": HourlyEvents,
    "sessions": LiveSessions,
    "signup-conversions": SignupConversions,
    "unverified-signups": UnverifiedSignups,
    "churn-alerts": ChurnAlerts,
    "cohort-retention": CohortRetention,
}

_MULTI_LINE_HELP = (
    "allow line breaks in quoted fields; a malformed record then fails the load"
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    if args.command == "query" and args.name not in all_queries():
        parser.error(f"no query named {args.name!r}; the command 'list' shows them all")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortflow",
        description="Funnel, retention and churn analytics on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name")
    query.add_argument("data_dir", help="folder that holds the input tables")
    _add_output_arguments(query)
    query.set_defaults(run=_run_query)

    build = commands.add_parser(
        "build", help="build the warehouse and the standard reports"
    )
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder of CSV exports")
    source.add_argument("--data-dir", help="folder that holds raw_events.parquet")
    source.add_argument(
        "--feed-dir", help="folder that holds event_feed.parquet, to merge in"
    )
    build.add_argument("--multi-line", action="store_true", help=_MULTI_LINE_HELP)
    build.add_argument("target", help="the warehouse's folder")
    build.add_argument(
        "--as-of", type=date.fromisoformat, default=CHURN_AS_OF, help="churn date"
    )
    build.add_argument(
        "--build-id", help="resume the build with this id, if it was started"
    )
    build.set_defaults(run=_run_build)

    report = commands.add_parser(
        "report", help="run a standard report on a stored warehouse"
    )
    report.add_argument("name", choices=reports.REPORTS)
    report.add_argument("warehouse", help="the warehouse's folder")
    report.add_argument(
        "--as-of", type=date.fromisoformat, default=CHURN_AS_OF, help="churn date"
    )
    _add_output_arguments(report)
    report.set_defaults(run=_run_report)

    load = commands.add_parser(
        "load-database", help="refresh a database table from CSV exports"
    )
    load.add_argument("csv", help="folder of CSV exports")
    load.add_argument("url", help="JDBC address of the database")
    load.add_argument(
        "table", help="the raw event table, which is created if it is missing"
    )
    load.add_argument("--multi-line", action="store_true", help=_MULTI_LINE_HELP)
    load.add_argument(
        "--properties", type=Path, help="JSON file of credentials and JDBC options"
    )
    load.set_defaults(run=_load_database)

    stream = commands.add_parser("stream", help="run a streaming job on a folder")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which deliveries or CSV exports land")
    stream.add_argument("target", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    stream.add_argument(
        "--history", help="warehouse to seed user-state or cohort-retention from"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="for deliveries, safe only if each write is one file",
    )
    stream.set_defaults(run=_run_stream)
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=30, help="rows to print without --output"
    )


def _list_queries() -> None:
    lines = []
    for topic in TOPICS:
        lines.append(topic)
        lines += [
            f"  {name:28}{query.__doc__}"
            for name, query in topic_queries(topic).items()
        ]
    print("\n".join(lines))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Warehouse(spark, args.warehouse).read_all()
    _write_or_show(reports.StandardReports(tables, args.as_of)[args.name], args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.csv and not args.multi_line:
        published = reports.csv_to_reports(
            spark, args.csv, args.target, args.as_of, args.build_id
        )
    else:
        warehouse = Warehouse(spark, args.target, args.build_id)
        if args.feed_dir:
            tables = warehouse.merge(read_event_feed(spark, args.feed_dir))
        elif args.csv:
            raw = warehouse.table("raw_events")
            quarantine = warehouse.table("refused_records")
            loading.reload_export(args.csv, raw, quarantine, args.build_id)
            tables = warehouse.rebuild()
        else:
            tables = warehouse.build(read_raw_events(spark, args.data_dir))
        published = reports.publish_reports(warehouse, tables, args.as_of)
    for name, report in {**published.reports, "headline": published.headline()}.items():
        print(name)
        report.show(truncate=40)


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    table = DatabaseTable(args.url, args.table, properties)
    row_count, rejected = loading.csv_to_database(
        spark, CsvInbox(args.csv), table, args.multi_line
    )
    print(f"loaded {row_count} rows; refused:")
    rejected.show(truncate=40)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if STREAMS[args.job] is CsvLanding:
        job = CsvLanding(spark, args.target, CsvInbox(args.inbox))
        stream = job.inbox.stream(spark, args.files_per_batch or FILES_PER_BATCH)
    else:
        job = STREAMS[args.job](spark, args.target)
        stream = stream_deliveries(spark, args.inbox, args.files_per_batch)
    if isinstance(job, UserState | CohortRetention):
        if not args.history:
            raise SystemExit(f"{args.job} needs --history")
        job.seed(Warehouse(spark, args.history).read("fact_events"))
    job.start(stream, args.every).awaitTermination()
    job.result().show(truncate=40)
