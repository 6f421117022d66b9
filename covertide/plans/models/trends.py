"""Linear trends in each company's monthly claim cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.functions.times import months_since_epoch, month_start
from covertide.plans.usable_rows import filter_costed_claims, with_standard_ein
from covertide.sources.tables import Tables

# Claims received before their service date, or more than this many days after it, count as misdated.
MAX_DELAY_DAYS = 730


def aggregate_monthly_costs(claims: DataFrame) -> DataFrame:
    """Sum `cents` per company and service `month` (months since epoch), excluding misdated claims."""
    valid_claims = claims.filter(
        F.datediff("received_on", "service_date").between(0, MAX_DELAY_DAYS)
    )
    return (
        filter_costed_claims(with_standard_ein(valid_claims))
        .groupBy("company_ein", months_since_epoch("service_date").alias("month"))
        .agg(F.sum("cents").alias("cents"))
    )


def fit_trends(claims: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each company's monthly cost, treating months without claims as 0.

    Empty months contribute nothing to the sums, so no rows are generated for them. The sums are
    exact integers, so a series with no trend has a slope of exactly 0 and a constant series has a
    null `r_squared`.
    """
    cost = F.col("cents").cast("decimal(18,0)")
    company_sums = (
        aggregate_monthly_costs(claims)
        .groupBy("company_ein")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum(cost).alias("total"),
            F.sum(cost * F.col("month")).alias("moment"),
            F.sum(cost * cost).alias("squares"),
        )
        .withColumn("months", F.col("last") - F.col("first") + 1)
        .filter(F.col("months") >= min_months)
    )
    months, total = F.col("months"), F.col("total")
    twice_co_moment = F.col("moment") * 2 - total * (F.col("first") + F.col("last"))
    co_moment = twice_co_moment.cast("double") / 2
    month_sum_squares = (months**3 - months) / 12
    cost_sum_squares = (F.col("squares") * months - total * total).cast(
        "double"
    ) / months
    return company_sums.select(
        "company_ein",
        month_start("first").alias("first_month"),
        "months",
        (from_cents(total.cast("double")) / months).alias("mean_cost"),
        from_cents(F.try_divide(co_moment, month_sum_squares)).alias("slope"),
        F.try_divide(co_moment**2, month_sum_squares * cost_sum_squares).alias(
            "r_squared"
        ),
    )


def company_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each company's monthly cost to find gradual growth that spike detection misses."""
    return fit_trends(Tables(spark, data_dir).claims)
