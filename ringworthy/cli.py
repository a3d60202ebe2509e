"""Run any job, one stage of the main run, or a query over a stored run, from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException

from ringworthy import catalog
from ringworthy.plans import outreach, stored_run
from ringworthy.runtime import session
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.extracts import SchemaError
from ringworthy.sources.warehouse import MissingTableError, Warehouse

_INPUT_ERRORS = (
    AnalysisException,
    FileExistsError,
    MissingTableError,
    SchemaError,
    outreach.InvalidTargetListError,
)


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    cluster = argparse.ArgumentParser(add_help=False)
    cluster.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    common = argparse.ArgumentParser(add_help=False, parents=[cluster])
    common.add_argument(
        "--settings", type=_load_settings, help="JSON file of changed settings"
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to look back from"
    )

    parser = argparse.ArgumentParser(prog="ringworthy", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    stage = commands.add_parser(
        "stage", parents=[common], help="Run one stage from stored tables."
    )
    stage.add_argument("table", choices=outreach.STAGES)
    stage.add_argument("--output", required=True, help="the folder of an earlier run")
    sql = commands.add_parser(
        "sql", parents=[cluster], help="Answer a query over a stored run."
    )
    sql.add_argument("query", help="a SELECT over the run's tables and views")
    sql.add_argument("--output", required=True, help="the folder of an earlier run")
    sql.add_argument("--show", type=int, default=20, help="how many rows to print")
    sql.set_defaults(settings=None, as_of=None)
    for name, job in catalog.discover_jobs().items():
        summary = catalog.get_job_summary(job)
        command = commands.add_parser(
            name, parents=[common], help=summary.replace("%", "%%"), description=summary
        )
        command.add_argument("--data", required=True, help="the folder of extracts")
        command.add_argument("--output", help="the folder to store tables in")
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        if "redo" in inspect.signature(job).parameters:
            command.add_argument(
                "--redo", type=date.fromisoformat, nargs="+", help="dates to redo"
            )
        command.set_defaults(job=job, redo=None)
    return parser


def _run_job(args: argparse.Namespace, settings: Settings | None) -> None:
    spark = session.start(args.local_cores)
    job_params = inspect.signature(args.job).parameters
    options = {"output_dir": args.output, "settings": settings, "redo": args.redo}
    job_kwargs = {
        name: value for name, value in options.items() if value and name in job_params
    }
    result = args.job(spark, args.data, **job_kwargs)
    if args.output and "output_dir" not in job_params:
        result = Warehouse(spark, args.output).write(f"results/{args.command}", result)
    result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit status."""
    args = _build_parser().parse_args(argv)
    settings = args.settings
    if args.as_of:
        settings = (settings or DEFAULTS).on(args.as_of)
    try:
        if args.command == "stage":
            warehouse = Warehouse(session.start(args.local_cores), args.output)
            print(args.table, outreach.run_stage(warehouse, args.table, settings))
        elif args.command == "sql":
            warehouse = Warehouse(session.start(args.local_cores), args.output)
            stored_run.run_query(warehouse, args.query).show(args.show, truncate=False)
        else:
            _run_job(args, settings)
    except _INPUT_ERRORS as error:
        print(f"ringworthy: {error}", file=sys.stderr)
        return 1
    return 0
