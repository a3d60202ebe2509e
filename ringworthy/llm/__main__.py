"""Run one of the corpus queries on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from ringworthy.catalog import get_job_summary
from ringworthy.llm import queries
from ringworthy.runtime import session
from ringworthy.sources.warehouse import Warehouse

_QUERIES = (
    queries.languages,
    queries.repeated_lines,
    queries.near_copies,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.quality_grades,
    queries.perplexities,
    queries.secrets,
    queries.licenses,
    queries.fingerprints,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringworthy.llm", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(query.__name__, help=get_job_summary(query))
        command.add_argument("--data", required=True, help="the folder of tables")
        command.add_argument(
            "--output", help="the folder to store the result in, under its name"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        command.add_argument("--local-cores", type=int, help="run on this machine")
        command.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = session.start(args.local_cores)
    try:
        result = args.query(spark, args.data)
    except AnalysisException as error:
        print(f"ringworthy.llm: {error}", file=sys.stderr)
        return 1
    if args.output:
        result = Warehouse(spark, args.output).write(args.name, result)
    result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
