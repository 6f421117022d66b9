"""Run one corpus operator over the tables of a folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from covertide.llm import queries
from covertide.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m covertide.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder with the Parquet tables"
    )
    parser.add_argument("--output", required=True, help="new Parquet folder")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    result = queries_by_name[options.query](
        spark or build_session(options.master), options.tables
    )
    result.write.parquet(options.output)


if __name__ == "__main__":
    main()
