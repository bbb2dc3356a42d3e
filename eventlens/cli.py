"""Command line: list the queries, run one, or refresh the snapshot and all reports."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.catalogue import QUERIES
from eventlens.plans.refresh import STAGES, full_refresh
from eventlens.plans.snapshot import IncompleteSnapshotError
from eventlens.plans.studies import SUITES
from eventlens.session import build_session
from eventlens.sources.schemas import TABLE_SCHEMAS
from eventlens.sources.tables import SchemaError, replace_table
from eventlens.streaming.backfill import InputChanged

_QUERY_OPTIONS = {
    "by": {"help": "user attribute, for the queries by dimension"},
    "suite": {"help": "study to write, for write_reports", "choices": (*SUITES, "all")},
    "name": {
        "help": "table to scan or replace",
        "choices": TABLE_SCHEMAS,
        "metavar": "TABLE",
    },
    "k": {"help": "number of clusters", "type": int},
    "seed": {"help": "seed of the random choices", "type": int},
    "as_of": {"help": "ignore events after this time", "type": datetime.fromisoformat},
    "dates": {
        "help": "dates for report_backfill",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "redo": {
        "help": "build finished dates anew",
        "action": "store_true",
        "default": None,
    },
}


def _option_to_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder of the <table>.parquet inputs"
    )
    common.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    run = subparsers.add_parser("run", parents=[common], help="run one query")
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument(
        "--output", help="folder for the query's tables and for its result"
    )
    for name, settings in _QUERY_OPTIONS.items():
        run.add_argument(_option_to_flag(name), **settings)
    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="load and write all reports"
    )
    refresh.add_argument(
        "--output", required=True, help="folder for the snapshot and the reports"
    )
    refresh.add_argument(
        "--id", required=True, help="name of this refresh; reuse it to resume"
    )
    refresh.add_argument("--stop-after", choices=STAGES)
    return parser


def _get_query_arguments(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> dict:
    """Build the query's keyword arguments, exiting with a usage error on unsupported options."""
    accepted = inspect.signature(QUERIES[options.query]).parameters
    values = {name: getattr(options, name) for name in _QUERY_OPTIONS}
    provided = {name: value for name, value in values.items() if value is not None}
    for name in provided.keys() - accepted:
        parser.error(f"{options.query} takes no {_option_to_flag(name)}")
    return provided | (
        {"output_dir": options.output} if "output_dir" in accepted else {}
    )


def _run_query(
    spark: SparkSession, options: argparse.Namespace, query_kwargs: dict
) -> DataFrame:
    result = QUERIES[options.query](spark, options.input, **query_kwargs)
    return (
        replace_table(result, f"{options.output}/result") if options.output else result
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in QUERIES.items()
        }
        sys.stdout.write(
            "".join(f"{name:32}{summary}\n" for name, summary in summaries.items())
        )
        return 0

    query_kwargs = (
        _get_query_arguments(options, parser) if options.command == "run" else {}
    )
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        if options.command == "run":
            result = _run_query(spark, options, query_kwargs)
        else:
            result = full_refresh(
                spark, options.input, options.output, options.id, options.stop_after
            )
    except (
        FileNotFoundError,
        SchemaError,
        IncompleteSnapshotError,
        InputChanged,
    ) as error:
        print(f"eventlens: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.show, truncate=False)
    return 0
