"""Run a built-in corpus report: ``python -m chirptally.llm NAME --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chirptally.llm import queries
from chirptally.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one report, in the given session or a new one."""
    reports = {
        name: member
        for name, member in inspect.getmembers(queries, inspect.isfunction)
        if member.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="chirptally.llm", description=queries.__doc__)
    parser.add_argument("name", choices=reports)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    args = parser.parse_args(argv)
    result = reports[args.name](spark or build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
