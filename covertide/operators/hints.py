"""Performance helpers that affect execution without changing results."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters or joins.

    Predicate pushdown inlines a projected expression into the filter, so a plain `withColumn`
    would evaluate it twice. Spark cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use otherwise idle cores.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
