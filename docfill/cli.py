"""The command line: run a configured backfill or any query, or compact a collection."""

from __future__ import annotations

import argparse
import json
import logging
import os
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docfill.plans.runs import log_run, run_configured
from docfill.session import build_session
from docfill.sinks.collection import Collection

log = logging.getLogger("docfill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if all writes succeeded."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except Exception:
        log.exception("the run failed")
        return 1


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    path = options.settings
    report = run_configured(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
    if report.index_name is None:
        log.warning("there is no job for table %r; nothing was done", report.job_name)
    if options.log:
        log_run(spark, options.log, report)
    print(json.dumps(report._asdict()))
    return 1 if report.failed else 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    result = pkgutil.resolve_name(f"docfill.{options.name}")(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    Collection.open(spark, options.collection).compact()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docfill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="run the backfill job that a settings file names"
    )
    run_parser.add_argument("settings", help="a file of key=value lines")
    run_parser.add_argument(
        "--log", help="a folder in which to keep the report of each run"
    )
    run_parser.set_defaults(command=_run)

    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of tables"
    )
    query_parser.add_argument("name", help="such as audits.wallets.shared_wallets")
    query_parser.add_argument(
        "data_dir", help="the folder that holds each table as NAME.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; by default show its start"
    )
    query_parser.set_defaults(command=_query)

    compact_parser = subparsers.add_parser(
        "compact", help="fold a collection's small writes into one table"
    )
    compact_parser.add_argument("collection", help="the collection's folder")
    compact_parser.set_defaults(command=_compact)
    return parser
