"""Command-line interface: ``python -m tillhouse <job> <arguments> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_args

from pyspark.sql import SparkSession

from tillhouse.catalog import discover_entry_points
from tillhouse.scratch import materialize
from tillhouse.session import build_session

# Quality gates: these jobs exit with status 1 if any result row matches the condition.
FAILURE_CONDITIONS = {
    "nightly_load": "tests_failed > 0",
    "lake_rebuild": "tests_failed > 0",
    "nightly_run": "tests_failed > 0",
    "gold_build": "NOT build_passed",
    "gold_tests": "NOT passed",
    "load_plan": "fault IS NOT NULL",
    "reconcile_payments": "NOT reconciled",
    "source_constraint_checks": "violations > 0",
    "verify_manifest": "NOT matches",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


ARGUMENT_PARSERS: dict[type, Callable[[str], object]] = {
    date: date.fromisoformat,
    datetime: utc_time,
    timedelta: seconds,
}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the parameter as a positional argument if it is required, otherwise as an option."""
    arg_type = next(
        iter(get_args(parameter.annotation)), parameter.annotation
    )  # Unwrap ``X | None``
    kwargs = (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": ARGUMENT_PARSERS.get(arg_type, arg_type)}
    )
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **kwargs)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, derived from its signature."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job or report."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in discover_entry_points().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=doc.split("\n")[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print (default: 50)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print or write its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    max_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    result = discover_entry_points()[job_name](spark, **options)
    if job_name in FAILURE_CONDITIONS:
        result = materialize(result)
    if output_path:
        result.write.parquet(output_path)
    else:
        # Sort for display, except for user-supplied SQL, which may have its own ORDER BY.
        display_df = result if job_name == "query" else result.orderBy(*result.columns)
        display_df.show(max_rows, truncate=False)
    return int(
        job_name in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[job_name]).isEmpty()
    )
