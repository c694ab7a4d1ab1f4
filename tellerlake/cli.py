"""Command-line interface for listing jobs, running a job and refreshing a warehouse."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tellerlake import catalog
from tellerlake.models.snapshots import SNAPSHOTS, StaleRunError, StoredHistory
from tellerlake.plans.refresh import FailedTestsError, Refresh, SelectionError
from tellerlake.session import build_session
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.bronze import load_bronze
from tellerlake.sources.feeds import FEED_LAYOUTS, Feeds
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.ingest import update_bronze


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for blocking test failures, an invalid selection or a stale run."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tellerlake").setLevel(logging.INFO)
    settings = Settings(
        args.run_ts,
        args.business_date or args.run_ts.date(),
        args.window_days,
        args.report_start,
        args.warehouse,
    )
    try:
        args.action(build_session(), args, settings)
    except (FailedTestsError, SelectionError, StaleRunError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _list_jobs() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, job in catalog.get_package_jobs(package).items():
            print(f"  {name:31}{job.__doc__.splitlines()[0]}")


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    result = catalog.run_job(args.job, spark, args.data, settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _refresh(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    warehouse = Warehouse(spark, settings.warehouse_dir)
    sql_sources = None
    if args.data:
        feeds = Feeds(spark, args.data)
        sources = feeds.with_archives()
        sql_sources = {feed: feeds.in_sql(feed) for feed in FEED_LAYOUTS}
    else:
        for snapshot in SNAPSHOTS:
            StoredHistory(warehouse, snapshot).refuse_older(settings.run_ts)
        if args.landing:
            sources = load_bronze(warehouse, args.landing, args.infer_types)
        else:
            sources = update_bronze(warehouse, args.new_files)
    refresh = Refresh(warehouse, sources, settings, args.strict, in_sql=sql_sources)
    for model, layer, row_count in sorted(refresh.run(args.select).collect()):
        print(f"{layer:10}{model:28}{row_count:>16,}")
    if refresh.report.table.exists():
        for model, column, test, failures, _ in sorted(
            refresh.report.table.read().filter("NOT passed").collect()
        ):
            print(f"failed: {test} on {model}.{column} ({failures:,})")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse",
        help="folder of the stored tables (default: a new one in the scratch folder)",
    )
    common_parser.add_argument(
        "--business-date",
        type=date.fromisoformat,
        help="last day that counts as past (default: the day of the run)",
    )
    common_parser.add_argument(
        "--window-days",
        type=int,
        default=DEFAULTS.window_days,
        help="length of the activity window (default: %(default)s)",
    )
    common_parser.add_argument(
        "--report-start",
        type=date.fromisoformat,
        default=DEFAULTS.report_start,
        help="first reported day (default: %(default)s)",
    )

    run_ts_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    parser = argparse.ArgumentParser(
        prog="tellerlake", description="A retail-bank customer warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they are for")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=catalog.get_all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--run-ts",
        **run_ts_kwargs,
        default=DEFAULTS.run_ts,
        help="UTC time of the run (default: %(default)s)",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    run_parser.set_defaults(action=_run)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common_parser], help="refresh and test the whole warehouse"
    )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument(
        "--landing", help="folder with one folder of delimited files per feed"
    )
    source_group.add_argument(
        "--new-files", help="like --landing, but each event file is loaded only once"
    )
    refresh_parser.add_argument(
        "--run-ts", **run_ts_kwargs, required=True, help="UTC time of today's files"
    )
    refresh_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="with --landing: keep lines with unreadable values",
    )
    refresh_parser.add_argument(
        "--select", nargs="+", metavar="MODEL", help="refresh only these models"
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="let a failed test block the models that depend on it",
    )
    refresh_parser.set_defaults(action=_refresh)
    return parser
