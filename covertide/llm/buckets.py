"""Split skewed buckets to bound their size without dropping rows."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join, union_all
from covertide.storage.scratch import Workspace


def split_skewed_buckets(
    df: DataFrame,
    splitters: Iterable[Callable[[DataFrame], DataFrame]],
    max_bucket_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Apply each splitter in turn to every `bucket` that still exceeds `max_bucket_rows` rows.

    A splitter must keep rows that need to be compared in the same bucket, and the last one must
    bound the bucket size itself. The limit then affects only performance, never the result.
    """
    completed_dfs = []
    for splitter in splitters:
        bucket_sizes = df.groupBy("bucket").count()
        skewed_buckets = workspace.table(
            bucket_sizes.filter(F.col("count") > max_bucket_rows).select("bucket")
        )
        if skewed_buckets.isEmpty():
            break
        completed_dfs.append(lookup_join(df, skewed_buckets, ["bucket"], "left_anti"))
        df = workspace.table(
            splitter(lookup_join(df, skewed_buckets, ["bucket"], "left_semi"))
        )
    return union_all([*completed_dfs, df])
