"""Skew-tolerant lag and lead that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertide.storage.scratch import materialize


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs holding the `carry` columns of the adjacent rows.

    Groups are sorted ascending with nulls last; a struct is null if there is no adjacent row.

    A plain window would sort a skewed group in one task. Instead, each group is split into
    contiguous slices that compute lag and lead independently, and a second pass over only the first
    and last row of each slice fills in the boundaries. By default slices come from range
    partitioning, which keeps them balanced for any data. To save a shuffle, pass as `slice_by` a
    non-null expression that is non-decreasing along `order_by` with a bounded row count per value.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    if slice_by is None:
        # Break ties by input partition ID so that even identical rows can be split across slices.
        df = df.withColumn("_slice", F.spark_partition_id())
        df = df.repartitionByRange(*keys, *sort_cols, "_slice")
        slice_by = F.spark_partition_id()

    value = F.struct(*carry)
    window = Window.partitionBy(*keys, "_slice").orderBy(*sort_cols)
    adjacent_cols = {
        "previous": F.lag(value).over(window),
        "next": F.lead(value).over(window),
    }
    sliced_df = materialize(
        df.withColumn("_slice", slice_by).withColumns(adjacent_cols)
    )

    is_interior = F.isnotnull("previous") & F.isnotnull("next")
    boundary_window = Window.partitionBy(*keys).orderBy(
        "_slice", F.isnotnull("previous")
    )
    boundary_df = sliced_df.filter(~is_interior).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value).over(boundary_window)),
            "next": F.coalesce("next", F.lead(value).over(boundary_window)),
        }
    )
    return sliced_df.filter(is_interior).unionByName(boundary_df).drop("_slice")
