"""Top-N and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based `rank` column.

    Spark pushes a literal row number limit below the shuffle (for limits up to 1,000 by default),
    so each task shuffles at most `top_n` rows per group, even for a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= top_n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full row with the highest `order_by` values per key, plus any aliased aggregates.

    Uses an aggregation rather than a window, so rows are partially deduplicated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_record = F.max(F.struct(*order_by, *value_cols)).alias("_winner")
    grouped = df.groupBy(*keys).agg(latest_record, *aggregates)
    agg_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select(*keys, "_winner.*", *agg_cols).select(*df.columns, *agg_cols)
