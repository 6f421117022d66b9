"""Multiplicative model of claim cost with company, claim-type and year factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.operators.raking import rake
from covertide.plans.usable_rows import filter_costed_claims, standardize_claims
from covertide.sources.tables import Tables


def fit_relativities(claims: DataFrame) -> DataFrame:
    """Return actual and fitted cost per company, claim type and service year.

    Fitted cost is the claim count times the three factors, which are raked so that fitted and actual
    totals match for every company, claim type and year. Only positive amounts are included.
    """
    cells = (
        filter_costed_claims(standardize_claims(claims))
        .filter(F.col("cents") > 0)
        .groupBy(
            "company_ein", "claim_type", F.year("service_date").alias("service_year")
        )
        .agg(F.count("*").alias("exposure"), from_cents(F.sum("cents")).alias("actual"))
    )
    return rake(
        cells, "company_ein", ["claim_type", "service_year"]
    ).withColumnsRenamed(
        {"exposure": "claim_count", "actual": "actual_cost", "fitted": "fitted_cost"}
    )


def claim_cost_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit company, type and year factors to claim cost, to compare actual with expected."""
    return fit_relativities(Tables(spark, data_dir).claims)
