"""A frequency-severity forecast of each company's claim cost, backtested against actuals.

All historical claims are used, with weights that decay exponentially with age. A company's expected
cost is its monthly claim frequency times its mean severity, which is shrunk towards the portfolio
mean when it has few claims. Two factors are estimated across the portfolio: seasonality from prior
years and recent severity inflation. Frequency spikes and very large claims seldom recur, so they
are downweighted. The forecast is the median rather than the mean, as that minimizes absolute error.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.plans.usable_rows import filter_costed_claims, with_standard_ein
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

HORIZON_DAYS = 90

_MONTH_DAYS = 365.25 / 12


@dataclass(frozen=True)
class Weighting:
    """Parameters for weighting historical claims.

    A claim's weight halves every `half_life_months`. Its amount is capped at `large_claim` times
    the mean absolute amount. `credible_claims` is the claim count at which a company's own
    experience gets the same weight as the portfolio's.
    """

    half_life_months: float = 24.0
    large_claim: float = 15.0
    credible_claims: float = 30.0


def _sum_if(value: Column, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, which is order-independent and keeps forecasts reproducible to the cent."""
    return F.coalesce(F.sum(value.cast("decimal(38,6)")).cast("double"), F.lit(0.0))


def aggregate_company_experience(
    history: DataFrame, cutoff: date, weighting: Weighting
) -> DataFrame:
    """Compute weighted totals per company over all its months, counted back from the cutoff."""

    def age_in_months(day: Column | str) -> Column:
        return F.floor((F.datediff(F.lit(cutoff), day) - 1) / _MONTH_DAYS)

    total_abs_cents, claim_count, portfolio_age = history.agg(
        F.sum(F.abs("cents")), F.count("*"), age_in_months(F.min("received_on"))
    ).first()
    cap = (
        int(weighting.large_claim * total_abs_cents / claim_count) if claim_count else 0
    )
    capped_cents = (F.signum("cents") * F.least(F.abs("cents"), F.lit(cap))).cast(
        "bigint"
    )
    age = F.col("age")
    claims = F.col("claims")
    cents = F.col("cents")
    company_window = Window.partitionBy("company_ein")
    # Service dates are capped at the received date, and late-arriving claims that predate the
    # portfolio don't extend the observation period.
    observed_months = (
        F.least(F.max(age).over(company_window), F.lit(portfolio_age or 0)) + 1
    )
    monthly = (
        history.withColumn("age", age_in_months(F.least("service_date", "received_on")))
        .groupBy("company_ein", "age")
        .agg(
            F.count("*").alias("claims"),
            F.sum(capped_cents).alias("cents"),
            F.sum(capped_cents.cast("decimal(18,0)") * capped_cents).alias("squares"),
        )
        .withColumn("span", F.greatest(observed_months, F.lit(3)))
        .withColumn("usual", F.sum(claims).over(company_window) / F.col("span"))
    )

    def decay(months: Column) -> Column:
        return F.pow(0.5, months / weighting.half_life_months)

    def in_season(months: Column) -> Column:
        """Return 1 for the three months of each prior year that match the horizon, else 0."""
        return (months % 12 >= 9).cast("int")

    def sum_over_span(value_fn: Callable[[Column], Column]) -> Column:
        months = F.sequence(F.lit(0), F.max("span") - 1)
        return F.aggregate(months, F.lit(0.0), lambda acc, month: acc + value_fn(month))

    # A spike exceeds 1.5 times the mean monthly count plus four Poisson standard deviations.
    spike_threshold = 1.5 * F.col("usual") + 4 * F.sqrt("usual") + 1
    weight = decay(age) * F.least(spike_threshold / claims, F.lit(1.0)) ** 4
    spike_discount = F.when(age < F.col("span"), decay(age) - weight)
    is_recent = (age < 12).cast("int")
    season_months = sum_over_span(lambda month: decay(month) * in_season(month))
    return monthly.groupBy("company_ein").agg(
        (sum_over_span(decay) - _exact_sum(spike_discount)).alias("months"),
        _exact_sum(weight * claims).alias("claims"),
        _exact_sum(weight * cents).alias("cents"),
        _exact_sum(weight * F.col("squares")).alias("squares"),
        (season_months - _exact_sum(spike_discount * in_season(age))).alias(
            "season_months"
        ),
        _exact_sum(weight * in_season(age) * claims).alias("season_claims"),
        _exact_sum(weight * is_recent * claims).alias("recent_claims"),
        _exact_sum(weight * is_recent * cents).alias("recent_cents"),
    )


def predict_costs(
    history: DataFrame, cutoff: date, weighting: Weighting = Weighting()
) -> DataFrame:
    """Compute `predicted_cost` per company for the horizon from the cutoff, using costed claims."""
    companies = materialize(aggregate_company_experience(history, cutoff, weighting))
    rate = F.col("claims") / F.col("months")
    prior_weight = weighting.credible_claims
    portfolio = companies.withColumn("even_season", rate * F.col("season_months")).drop(
        "company_ein"
    )
    totals = portfolio.agg(
        *[_exact_sum(F.col(name)).alias(name) for name in portfolio.columns]
    ).first()
    if totals["cents"] <= 0:
        return companies.select("company_ein", F.lit(0.0).alias("predicted_cost"))

    mean_severity = totals["cents"] / totals["claims"]

    def shrink_severity(cents, claims):
        return (cents + prior_weight * mean_severity) / (claims + prior_weight)

    seasonality = (totals["season_claims"] + prior_weight) / (
        totals["even_season"] + prior_weight
    )
    inflation = (
        shrink_severity(totals["recent_cents"], totals["recent_claims"]) / mean_severity
    )
    expected_claims = rate * (seasonality * HORIZON_DAYS / _MONTH_DAYS)
    mean = (
        expected_claims * shrink_severity(F.col("cents"), F.col("claims")) * inflation
    )
    # Wilson-Hilferty median of a gamma distribution with the total cost's mean and variance.
    shape = expected_claims * (mean_severity * totals["cents"] / totals["squares"])
    median = mean * F.greatest(1 - F.try_divide(F.lit(1 / 9), shape), F.lit(0.0)) ** 3
    predicted = from_cents(F.greatest(F.rint(median), F.lit(0.0)))
    return companies.select("company_ein", predicted.alias("predicted_cost"))


def forecast_costs(
    claims: DataFrame, cutoff: date, weighting: Weighting = Weighting()
) -> DataFrame:
    """Return the baseline, actual and predicted cost for each company known at the cutoff.

    The baseline covers the `HORIZON_DAYS` before the cutoff, and the actual cost those starting on
    it. The forecast uses only claims received before the cutoff.
    """
    costed = filter_costed_claims(with_standard_ein(claims))
    is_known = F.col("received_on") < cutoff
    days_ahead = F.datediff("service_date", F.lit(cutoff))
    baseline = _sum_if(F.col("cents"), is_known & days_ahead.between(-HORIZON_DAYS, -1))
    actual = _sum_if(F.col("cents"), days_ahead.between(0, HORIZON_DAYS - 1))
    outcomes = costed.groupBy("company_ein").agg(
        F.bool_or(is_known).alias("is_known"),
        from_cents(baseline).alias("baseline_cost"),
        from_cents(actual).alias("actual_cost"),
    )
    return (
        outcomes.filter("is_known")
        .drop("is_known")
        .join(
            predict_costs(costed.filter(is_known), cutoff, weighting),
            "company_ein",
            "left",
        )
        .fillna(0.0, ["predicted_cost"])
    )


def claim_cost_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast each company's claim cost for the 90 days from a cutoff, alongside actual cost."""
    return forecast_costs(Tables(spark, data_dir).claims, cutoff)
