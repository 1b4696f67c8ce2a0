"""Command-line interface to ingest a log folder, run a named plan or update a live view."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowgauge import schemas
from flowgauge.ingest import IngestJob, RunMode
from flowgauge.plans.catalog import PLANS
from flowgauge.session import build_session
from flowgauge.settings import DECIMAL_UNITS, DEFAULT_MARKERS, DEFAULT_UNITS, Site
from flowgauge.sinks import FileSink
from flowgauge.sinks.database import Connection, DatabaseTable
from flowgauge.sinks.parquet_table import ParquetTable
from flowgauge.sinks.split_text import SplitTextFolder
from flowgauge.sources.ledger import Ledger, read_text_ledger
from flowgauge.sources.logs import LogFolder
from flowgauge.streaming.fanout import LiveFanoutAlerts
from flowgauge.streaming.logs import watch_logs
from flowgauge.streaming.runner import read_record_stream
from flowgauge.streaming.sessions import LiveHostSessions
from flowgauge.streaming.traffic import (
    LiveDistinctTraffic,
    LiveHostMinutes,
    LiveHostRates,
)
from flowgauge.streaming.unanswered import LiveUnansweredFlows

LIVE_VIEWS = {
    "host_minutes": LiveHostMinutes,
    "host_rates": LiveHostRates,
    "distinct_traffic": LiveDistinctTraffic,
    "host_sessions": LiveHostSessions,
    "fanout_alerts": LiveFanoutAlerts,
    "unanswered_flows": LiveUnansweredFlows,
}

# Read the password from the environment to keep it out of process listings.
PASSWORD_ENV_VAR = "FLOWGAUGE_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "ingest":
        if options.sink == "database" and not options.table:
            parser.error("--sink database needs --table")
        if options.watch and options.mode is RunMode.TEST:
            parser.error("--watch would go on past the two files of --mode test")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowgauge").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    ingest = subparsers.add_parser(
        "ingest", help="turn a folder of flow logs into features"
    )
    ingest.set_defaults(action=_ingest)
    ingest.add_argument("logs", help="local or cluster folder of nfcapd* files")
    ingest.add_argument(
        "destination", help="output folder, or JDBC URL for --sink database"
    )
    ingest.add_argument(
        "state", help="folder for the ledger, the rejects and stream progress"
    )
    ingest.add_argument(
        "--sink", choices=["text", "parquet", "database"], default="text"
    )
    ingest.add_argument(
        "--mode", type=RunMode, choices=list(RunMode), default=RunMode.NORMAL
    )
    ingest.add_argument(
        "--watch", action="store_true", help="then look for new logs every minute"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    ingest.add_argument(
        "--files-per-commit", type=int, default=IngestJob.files_per_commit
    )
    ingest.add_argument(
        "--text-ledger", help="text ledger whose files also count as committed"
    )
    ingest.add_argument("--table", help="existing database table")
    ingest.add_argument(
        "--driver", help="JDBC class, for a jar that comes with the job"
    )
    ingest.add_argument(
        "--user", help=f"database user, whose password is in ${PASSWORD_ENV_VAR}"
    )

    run = subparsers.add_parser("run", help="run a named plan on a folder of tables")
    run.set_defaults(action=_run_plan)
    run.add_argument(
        "plan", choices=PLANS, metavar="plan", help="a name from the list command"
    )
    run.add_argument("data_dir", help="folder of the site's Parquet tables")
    run.add_argument(
        "--output", help="new Parquet table for the result; else some rows are shown"
    )

    live = subparsers.add_parser(
        "live", help="bring a live view up to date with arriving records"
    )
    live.set_defaults(action=_update_view)
    live.add_argument("view", choices=LIVE_VIEWS)
    live.add_argument(
        "inbox", help="folder into which Parquet files of decoded records are moved"
    )
    live.add_argument("state", help="folder for the view's tables and stream progress")
    live.add_argument(
        "--watch", action="store_true", help="look for new records every minute"
    )
    live.add_argument(
        "--output", help="new Parquet table for the view; else some rows are shown"
    )

    for subparser in (ingest, run, live):
        subparser.add_argument(
            "--marker", action="append", help="text in every monitored address"
        )
    for subparser in (ingest, run):
        subparser.add_argument(
            "--decimal-units", action="store_true", help="M is 10^6 and G 10^9"
        )
    live.set_defaults(decimal_units=False)

    subparsers.add_parser("list", help="list the named plans").set_defaults(
        action=_list_plans
    )
    return parser


def _build_site(options: argparse.Namespace) -> Site:
    units = DECIMAL_UNITS if options.decimal_units else DEFAULT_UNITS
    return Site(tuple(options.marker or DEFAULT_MARKERS), units)


def _ingest(options: argparse.Namespace) -> None:
    spark = build_session()
    site = _build_site(options)
    text_ledger = (
        read_text_ledger(spark, options.text_ledger) if options.text_ledger else None
    )
    job = IngestJob(
        spark,
        LogFolder(spark, options.logs),
        _build_sink(spark, options, site),
        ParquetTable(spark, f"{options.state}/rejects", schemas.REJECTS),
        Ledger(spark, f"{options.state}/ledger", text_ledger),
        site,
        options.strict,
        options.files_per_commit,
    )
    print(f"{job.run(options.mode)} files processed")
    if options.watch:
        watch_logs(job, f"{options.state}/checkpoint", keep_polling=True)


def _build_sink(
    spark: SparkSession, options: argparse.Namespace, site: Site
) -> FileSink:
    if options.sink == "text":
        return SplitTextFolder(spark, options.destination, site)
    if options.sink == "parquet":
        return ParquetTable(spark, options.destination)
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    jdbc_options = {**credentials, "driver": options.driver}
    properties = {key: value for key, value in jdbc_options.items() if value}
    return DatabaseTable(
        spark, Connection(options.destination, properties), options.table
    )


def _run_plan(options: argparse.Namespace) -> None:
    plan = PLANS[options.plan]
    kwargs = (
        {"site": _build_site(options)}
        if "site" in inspect.signature(plan).parameters
        else {}
    )
    _write_or_show(plan(build_session(), options.data_dir, **kwargs), options.output)


def _update_view(options: argparse.Namespace) -> None:
    spark = build_session()
    view = LIVE_VIEWS[options.view](spark, options.state, _build_site(options))
    view.run(read_record_stream(spark, options.inbox), keep_polling=options.watch)
    _write_or_show(view.read(), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _list_plans(_options: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:32}{plan.__doc__.splitlines()[0]}")
