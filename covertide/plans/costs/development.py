"""Claim development by service month: lag triangles and incurred but not reported (IBNR) cost."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.functions.text import normalize_label
from covertide.functions.times import months_since_epoch
from covertide.operators.joins import union_all
from covertide.operators.series import before, cumulative_window
from covertide.plans.usable_rows import filter_costed_claims, has_placeholder_date
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize


def arrivals_by_lag(claims: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate `claim_count` and `cents` by service month, reporting lag and any extra keys.

    The lag is in calendar months. Claims with a service date after their received date are
    excluded as data entry errors.
    """
    service_month = F.trunc("service_date", "month").alias("service_month")
    lag = (
        months_since_epoch("received_on") - months_since_epoch("service_date")
    ).alias("lag_months")
    return (
        filter_costed_claims(
            claims.filter(F.col("service_date") <= F.col("received_on"))
        )
        .groupBy(*keys, service_month, lag)
        .agg(F.count("*").alias("claim_count"), F.sum("cents").alias("cents"))
    )


def lag_triangle(claims: DataFrame) -> DataFrame:
    """Return incremental cost, cumulative cost and its share of the month's reported total by lag."""
    month_window = Window.partitionBy("service_month")
    return (
        arrivals_by_lag(claims)
        .withColumn(
            "known",
            F.sum("cents").over(cumulative_window(month_window.orderBy("lag_months"))),
        )
        .select(
            "service_month",
            "lag_months",
            "claim_count",
            from_cents("cents").alias("added_cost"),
            from_cents("known").alias("cumulative_cost"),
            F.try_divide("known", F.sum("cents").over(month_window)).alias(
                "share_known"
            ),
        )
    )


def estimate_outstanding_costs(
    claims: DataFrame, credible_months: float = 1.0
) -> DataFrame:
    """Return reported cost and a chain ladder IBNR estimate per claim type and service month.

    Each lag's development rate is its incremental cost divided by the cumulative cost before it,
    over the service months that have reached that lag. A month's reported cost is projected using
    the rates of all later lags. The latest received month is treated as complete.

    Service months before the first received month contain only late-arriving claims, so they are
    excluded from the rates. This includes claims with the placeholder date, which are reported in
    separate rows flagged `is_placeholder`. A rate based on less cost than `credible_months` average
    months is scaled down proportionally.
    """
    claim_type = F.coalesce(normalize_label("claim_type"), F.lit("(none)")).alias(
        "claim_type"
    )
    is_placeholder = has_placeholder_date().alias("is_placeholder")
    triangle = materialize(arrivals_by_lag(claims, claim_type, is_placeholder))
    service_month_index = months_since_epoch("service_month")
    received_bounds = triangle.agg(
        *[
            agg_fn(service_month_index + F.col("lag_months"))
            for agg_fn in (F.min, F.max)
        ]
    ).first()
    first_received_month, valuation_month = (
        F.lit(month).cast("int") for month in received_bounds
    )
    eligible_cents = F.sum(
        F.when(service_month_index >= first_received_month, F.col("cents"))
    )
    monthly_totals = triangle.groupBy(
        "claim_type",
        "service_month",
        "is_placeholder",
        (valuation_month - service_month_index).alias("lag_months"),
    ).agg(F.sum("cents").alias("known"), eligible_cents.alias("reached"))
    lag_totals = triangle.groupBy("claim_type", "lag_months").agg(
        eligible_cents.alias("added")
    )

    # A lag's base is the total cost at earlier lags, minus the months that have not reached it.
    type_window = Window.partitionBy("claim_type")
    lag_window = type_window.orderBy("lag_months", F.asc_nulls_first("service_month"))
    base_cents = F.sum(F.coalesce("added", -F.col("reached"))).over(before(lag_window))
    credibility_threshold = credible_months * F.avg("reached").over(type_window)
    log_growth = F.log1p(F.col("added") / F.greatest("base", "credible"))
    remaining_log_growth = F.sum("growth").over(
        lag_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        union_all([lag_totals, monthly_totals])
        .withColumns({"base": base_cents, "credible": credibility_threshold})
        .withColumn("growth", F.when(F.col("base") > 0, log_growth))
        .withColumn("ahead", F.coalesce(remaining_log_growth, F.lit(0.0)))
        .filter(F.isnotnull("service_month"))
        .select(
            "claim_type",
            "service_month",
            F.col("lag_months").alias("age_months"),
            from_cents("known").alias("known_cost"),
            (from_cents("known") * F.expm1("ahead")).alias("outstanding_cost"),
            F.exp(-F.col("ahead")).alias("completion"),
            "is_placeholder",
        )
    )


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each service month's claim cost develops as late claims arrive."""
    return lag_triangle(Tables(spark, data_dir).claims)


def unreported_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim cost for each service month."""
    return estimate_outstanding_costs(Tables(spark, data_dir).claims)
