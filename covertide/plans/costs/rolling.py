"""Daily and trailing claim cost per company, without EIN normalization or deduplication."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents, relative_change
from covertide.operators.series import range_sum
from covertide.plans.usable_rows import filter_costed_claims
from covertide.sources.tables import Tables

WINDOW_DAYS = 90

Baseline = Literal["previous_claim_day", "prior_period"]


def filter_reportable_claims(claims: DataFrame) -> DataFrame:
    """Return the claims used in cost reports: those with an EIN, a service date and an amount."""
    return filter_costed_claims(claims.filter(F.isnotnull("company_ein")))


def daily_totals(claims: DataFrame) -> DataFrame:
    """Aggregate `cents` and `claim_count` by company and service date, for days with claims only."""
    return (
        filter_reportable_claims(claims)
        .groupBy("company_ein", "service_date")
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("claim_count"))
    )


def trailing_costs(
    daily_costs: DataFrame,
    window_days: int = WINDOW_DAYS,
    baseline: Baseline = "previous_claim_day",
) -> DataFrame:
    """Compute the trailing window cost for each claim day and its change from a baseline.

    The baseline is either the trailing cost on the company's previous claim day, however long
    ago, or the cost of the equal-length period immediately before the window. Partial windows at
    the start of a series are included. The daily `cents` column is retained.
    """
    company_window = Window.partitionBy("company_ein").orderBy("day")
    baselines = {
        "previous_claim_day": F.lag("current").over(company_window),
        "prior_period": range_sum(
            "cents", company_window, 1 - 2 * window_days, -window_days
        ),
    }
    return (
        daily_costs.withColumn("day", F.unix_date("service_date"))
        .withColumn("current", range_sum("cents", company_window, 1 - window_days, 0))
        .withColumn("previous", baselines[baseline])
        .select(
            "company_ein",
            F.date_sub("service_date", window_days - 1).alias("window_start"),
            F.col("service_date").alias("window_end"),
            from_cents("previous").alias("previous_cost"),
            from_cents("current").alias("current_cost"),
            relative_change(F.col("current"), F.col("previous")).alias("pct_change"),
            "cents",
        )
    )


def rename_costs_for_window(df: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Rename both cost columns to include the window length, such as `prev_90d_cost`."""
    return df.withColumnsRenamed(
        {
            "previous_cost": f"prev_{window_days}d_cost",
            "current_cost": f"current_{window_days}d_cost",
        }
    )


def daily_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total claim cost per company and service date."""
    return daily_totals(Tables(spark, data_dir).claims).select(
        "company_ein",
        "service_date",
        from_cents("cents").alias("daily_cost"),
        "claim_count",
    )


def rolling_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's trailing 90-day claim cost and its change since the prior claim day."""
    rolling_costs = trailing_costs(daily_totals(Tables(spark, data_dir).claims)).select(
        "company_ein",
        "window_start",
        "window_end",
        "current_cost",
        "previous_cost",
        "pct_change",
    )
    return rename_costs_for_window(rolling_costs)
