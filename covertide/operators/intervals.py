"""Date interval operators: merging, gap and overlap detection, and coverage lookups.

A span has inclusive integer bounds `first_day` and `last_day`, in days since 1970-01-01. Spans are
aggregated to one row per key and day before any window function runs, so each window partition is
bounded by the number of distinct days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join
from covertide.operators.series import before, assign_run_id, cumulative_window

# Sentinel `last_day` for open-ended spans: later than any date, with headroom to avoid overflow.
OPEN_END_DAY = 1_000_000_000


def to_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Replace two date columns with span bounds, treating a null end as open-ended.

    Rows with a null start or an end before the start are dropped.
    """
    is_valid = F.isnotnull(start_col) & (
        F.isnull(end_col) | (F.col(end_col) >= F.col(start_col))
    )
    return (
        df.filter(is_valid)
        .withColumns(
            {
                "first_day": F.unix_date(start_col),
                "last_day": F.coalesce(F.unix_date(end_col), F.lit(OPEN_END_DAY)),
            }
        )
        .drop(start_col, end_col)
    )


def day_to_date(day: Column | str) -> Column:
    """Convert a span bound to a date, or to null if it is open-ended."""
    return F.date_from_unix_date(F.nullif(day, F.lit(OPEN_END_DAY)))


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent spans per key. `span_count` is the number of spans merged."""
    by_start = spans.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day"), F.count("*").alias("span_count")
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    return (
        by_start.withColumn("reach", F.max("last_day").over(before(window)))
        .withColumn(
            "run", assign_run_id(F.col("first_day") > F.col("reach") + 1, window)
        )
        .groupBy(*keys, "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("span_count").alias("span_count"),
        )
        .drop("run")
    )


def find_gaps(
    spans: DataFrame, keys: Sequence[str], threshold_days: int, label: str | None = None
) -> DataFrame:
    """Find gaps per key where a span starts more than `threshold_days` after all earlier ones end.

    Returns the keys, `ended_day` and `resumed_day`. If a `label` column is given, `ended_by` and
    `resumed_by` hold the labels of the spans before and after the gap. Ties resolve to the last and
    first span respectively, ordered by start, end and label with nulls last.
    """
    if label is None:
        aggs = [F.max("last_day").alias("last_day")]
        closing_span = F.struct("last_day")
        label_cols = []
    else:
        sort_key = F.struct(
            "last_day", "first_day", F.isnull(label).alias("unlabelled"), label
        )
        aggs = [F.max(sort_key).alias("closing"), F.min(sort_key).alias("opening")]
        closing_span = F.col("closing")
        label_cols = [
            F.col("reach")[label].alias("ended_by"),
            F.col("opening")[label].alias("resumed_by"),
        ]
    preceding_window = before(Window.partitionBy(*keys).orderBy("first_day"))
    return (
        spans.groupBy(*keys, "first_day")
        .agg(*aggs)
        .withColumn("reach", F.max(closing_span).over(preceding_window))
        .filter(F.col("first_day") - F.col("reach.last_day") > threshold_days)
        .select(
            *keys,
            F.col("reach.last_day").alias("ended_day"),
            F.col("first_day").alias("resumed_day"),
            *label_cols,
        )
    )


def span_edges(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count spans per key starting on each `day` (`opened`) or ending the day before (`closed`)."""
    events = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(True).alias("opens")),
        F.struct((F.col("last_day") + 1).alias("day"), F.lit(False).alias("opens")),
    )
    return (
        spans.select(*keys, F.inline(events))
        .groupBy(*keys, "day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )


def find_overlaps(
    spans: DataFrame, keys: Sequence[str], min_spans: int = 2
) -> DataFrame:
    """Find maximal ranges per key with at least `min_spans` active spans, and the `peak` count."""
    window = Window.partitionBy(*keys).orderBy("day")
    active_counts = span_edges(spans, keys).withColumns(
        {
            "depth": F.sum(F.col("opened") - F.col("closed")).over(
                cumulative_window(window)
            ),
            "last_day": F.lead("day").over(window) - 1,
        }
    )
    return (
        active_counts.withColumn(
            "run", assign_run_id(F.col("depth") < min_spans, window)
        )
        .filter(F.col("depth") >= min_spans)
        .groupBy(*keys, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("depth").alias("peak"),
        )
        .drop("run")
    )


def with_covering_priority(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    priority: Column,
    highest: bool = True,
    block_days: int = 128,
) -> DataFrame:
    """Add `cover`: the highest (or lowest) `priority` among the key's spans that contain `day`.

    `points` must have one row per key and day; `cover` is null if no span contains the day. This is
    a binned range join: days are grouped into blocks, and each span is clipped to the blocks where
    its key has points, so open-ended spans add no extra cost. Identical clipped spans keep only the
    best priority, so the work per block is bounded by the block size regardless of the span count.
    """
    agg_func, array_func = (F.max, F.array_max) if highest else (F.min, F.array_min)

    def to_block(day_col: str) -> Column:
        return F.floor(F.col(day_col) / block_days)

    binned_points = points.withColumn("block", to_block("day"))
    blocks = binned_points.select(*keys, "block").distinct()
    blocks_by_key = blocks.groupBy(*keys).agg(F.collect_list("block").alias("blocks"))
    overlapping_blocks = F.filter(
        "blocks",
        lambda block: block.between(to_block("first_day"), to_block("last_day")),
    )
    block_start = F.col("block") * block_days
    clipped_spans = (
        lookup_join(spans, blocks_by_key, keys, "inner")
        .withColumn("block", F.explode(overlapping_blocks))
        .groupBy(
            *keys,
            "block",
            F.greatest("first_day", block_start).alias("first_day"),
            F.least("last_day", block_start + (block_days - 1)).alias("last_day"),
        )
        .agg(agg_func(priority).alias("priority"))
        .groupBy(*keys, "block")
        .agg(
            F.collect_list(F.struct("first_day", "last_day", "priority")).alias(
                "clippings"
            )
        )
    )
    covering_spans = F.filter(
        "clippings",
        lambda span: F.col("day").between(span["first_day"], span["last_day"]),
    )
    return lookup_join(binned_points, clipped_spans, [*keys, "block"]).select(
        *points.columns, array_func(covering_spans["priority"]).alias("cover")
    )
