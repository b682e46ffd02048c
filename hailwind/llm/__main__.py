"""Run a predefined corpus query: ``python -m hailwind.llm NAME --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hailwind.llm import queries
from hailwind.session import build_session


def get_corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`hailwind.llm.queries`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="hailwind.llm", description="Run a corpus query."
    )
    parser.add_argument("name", choices=get_corpus_queries())
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    args = parser.parse_args(argv)
    result_df = get_corpus_queries()[args.name](spark or build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
