"""Continuous coverage periods, overlapping coverage, and daily counts of covered companies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.times import days_between
from covertide.operators.intervals import (
    day_to_date,
    find_overlaps,
    merge_spans,
    span_edges,
)
from covertide.operators.series import cumulative_window
from covertide.plans.usable_rows import (
    LINE_KEYS,
    get_plan_spans,
    with_normalized_labels,
)
from covertide.sources.tables import Tables


def merge_coverage_periods(plans: DataFrame) -> DataFrame:
    """Merge plans into continuous periods per company and type; open-ended ones have a null end."""
    start = day_to_date("first_day")
    end = day_to_date("last_day")
    return merge_spans(get_plan_spans(plans), LINE_KEYS).select(
        *LINE_KEYS,
        start.alias("period_start"),
        end.alias("period_end"),
        (days_between(start, end) + 1).alias("covered_days"),
        F.col("span_count").alias("plan_rows"),
    )


def find_overlapping_coverage(plans: DataFrame) -> DataFrame:
    """Find the maximal intervals in which two or more carriers covered the same company and type.

    Each carrier's plans are merged first, so the overlap count reflects carriers rather than plans.
    """
    spans = with_normalized_labels(get_plan_spans(plans), "carrier_name")
    return find_overlaps(
        merge_spans(spans, [*LINE_KEYS, "carrier_name"]), LINE_KEYS
    ).select(
        *LINE_KEYS,
        day_to_date("first_day").alias("overlap_start"),
        day_to_date("last_day").alias("overlap_end"),
        F.col("peak").alias("peak_carriers"),
    )


def count_daily_covered_companies(plans: DataFrame) -> DataFrame:
    """Count companies covered, gained and lost per plan type and day over the `received_on` range.

    Counts only change at period boundaries, so only the boundaries are aggregated. The resulting
    few rows per plan type are exploded into calendar days last.
    """
    first_day, last_day = plans.agg(
        F.unix_date(F.min("received_on")), F.unix_date(F.max("received_on"))
    ).first()
    first_day = F.lit(first_day).cast("int")
    last_day = F.lit(last_day).cast("int")
    window = Window.partitionBy("plan_type").orderBy("day")
    is_earliest = F.lag("day").over(window).isNull()
    intervals = span_edges(
        merge_spans(get_plan_spans(plans), LINE_KEYS), ["plan_type"]
    ).withColumns(
        {
            "covered": F.sum(F.col("opened") - F.col("closed")).over(
                cumulative_window(window)
            ),
            "fill_from": F.when(is_earliest, first_day).otherwise(
                F.greatest("day", first_day)
            ),
            "fill_to": F.least(F.lead("day").over(window) - 1, last_day),
        }
    )
    calendar_days = intervals.filter(F.col("fill_from") <= F.col("fill_to")).withColumn(
        "calendar_day", F.explode(F.sequence("fill_from", "fill_to"))
    )
    days_since_boundary = F.col("calendar_day") - F.col("day")
    return calendar_days.select(
        "plan_type",
        day_to_date("calendar_day").alias("calendar_day"),
        F.when(days_since_boundary >= 0, F.col("covered"))
        .otherwise(0)
        .alias("covered_companies"),
        F.when(days_since_boundary == 0, F.col("opened")).otherwise(0).alias("gained"),
        F.when(days_since_boundary == 0, F.col("closed")).otherwise(0).alias("lost"),
    )


def find_expiring_periods(
    plans: DataFrame, as_of: date | None = None, horizon_days: int = 60
) -> DataFrame:
    """Find periods active on `as_of` that end within `horizon_days` of it.

    `as_of` defaults to the latest `received_on`. `resumes_on` is the start of the next known
    period, or null if there is none.
    """
    as_of_date = F.lit(as_of or plans.agg(F.max("received_on")).first()[0]).cast("date")
    window = Window.partitionBy(*LINE_KEYS).orderBy("period_start")
    return (
        merge_coverage_periods(plans)
        .withColumns(
            {
                "days_left": days_between(as_of_date, "period_end"),
                "resumes_on": F.lead("period_start").over(window),
            }
        )
        .filter(
            (F.col("period_start") <= as_of_date)
            & F.col("days_left").between(0, horizon_days)
        )
        .select(*LINE_KEYS, "period_start", "period_end", "days_left", "resumes_on")
    )


def coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each company's overlapping and adjacent plans into continuous periods."""
    return merge_coverage_periods(Tables(spark, data_dir).plans)


def plan_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a company held the same plan type with multiple carriers."""
    return find_overlapping_coverage(Tables(spark, data_dir).plans)


def covered_companies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies covered each day per plan type, with gains and losses."""
    return count_daily_covered_companies(Tables(spark, data_dir).plans)


def expiring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coverage that ends within 60 days with no contiguous renewal, to flag upcoming gaps."""
    return find_expiring_periods(Tables(spark, data_dir).plans)
