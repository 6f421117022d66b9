"""Skew-tolerant joins, and unions of DataFrames with different schemas."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Equi-join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions across tasks, but only when both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join loses this
    optimisation when the lookup table is aggregated by the join key. Null-safe equality shuffles on
    its own derived expressions, so the plan always stays eligible for skew join handling.
    """
    if not nulls_equal:
        lookup_df = lookup_df.filter(
            reduce(operator.and_, [F.isnotnull(key) for key in on])
        )
    aliases = {key: f"_table_{key}" for key in on}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, in first-seen column order, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
