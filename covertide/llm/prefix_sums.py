"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows and add the partition id as `slice`.

    Spark resamples the boundaries on each evaluation, so materialize the result before use.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows of each group.

    `slice` must be non-decreasing along `order_by`. Each slice is sorted independently, and only
    the per-slice totals are combined across a group.
    """

    def sum_preceding(
        column: Column, partition_keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    slice_keys = [*group_keys, "slice"]
    totals = df.groupBy(*slice_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *slice_keys,
        sum_preceding(F.col("total"), group_keys, ["slice"]).alias("_offset")
    )
    local_sums = df.withColumn(output_col, sum_preceding(value, slice_keys, order_by))
    joined = lookup_join(local_sums, offsets, slice_keys, "inner", nulls_equal=True)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_offset", "slice"
    )
