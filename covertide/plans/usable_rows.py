"""Filter and standardize claim and plan rows for the analyses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertide.functions.identifiers import standard_ein
from covertide.functions.measures import is_finite, to_cents
from covertide.functions.text import normalize_label
from covertide.operators.hints import with_expensive_column
from covertide.operators.intervals import to_spans

# Join keys between claims and plans. A line of coverage is one company and one plan type.
LINE_KEYS = ("company_ein", "plan_type")
# Sentinel value that source systems use for an unknown service date.
PLACEHOLDER_DATE = date(1970, 1, 1)


def has_placeholder_date() -> Column:
    """Return whether a claim's service date is `PLACEHOLDER_DATE` or an earlier sentinel."""
    return F.col("service_date") <= PLACEHOLDER_DATE


def with_standard_ein(df: DataFrame) -> DataFrame:
    """Standardize `company_ein`, dropping rows whose EIN can't be standardized."""
    standardized = with_expensive_column(df, "company_ein", standard_ein("company_ein"))
    return standardized.filter(F.isnotnull("company_ein"))


def with_normalized_labels(df: DataFrame, *label_columns: str) -> DataFrame:
    """Drop rows with a null in any label column, then trim and lowercase the labels."""
    for column in label_columns:
        df = df.filter(F.isnotnull(column)).withColumn(column, normalize_label(column))
    return df


def standardize_claims(claims: DataFrame) -> DataFrame:
    """Return claims with a standardized EIN and a normalized claim type."""
    return with_normalized_labels(with_standard_ein(claims), "claim_type")


def filter_costed_claims(claims: DataFrame) -> DataFrame:
    """Keep claims with a service date and a finite amount, and add the amount in whole `cents`."""
    valid_claims = claims.filter(F.isnotnull("service_date") & is_finite("amount"))
    return valid_claims.withColumn("cents", to_cents(F.col("amount")))


def key_claims_by_line(claims: DataFrame) -> DataFrame:
    """Key standardized, dated claims by `LINE_KEYS` and epoch `day` for joining to plan spans."""
    dated = standardize_claims(claims).filter(F.isnotnull("service_date"))
    return dated.withColumnRenamed("claim_type", "plan_type").withColumn(
        "day", F.unix_date("service_date")
    )


def aggregate_daily_line_costs(claims: DataFrame) -> DataFrame:
    """Aggregate `claim_count` and `cents` per line of coverage and service `day`."""
    return (
        filter_costed_claims(key_claims_by_line(claims))
        .groupBy(*LINE_KEYS, "day")
        .agg(F.count("*").alias("claim_count"), F.sum("cents").alias("cents"))
    )


def get_plan_spans(plans: DataFrame) -> DataFrame:
    """Convert plans to spans of covered days, with a standardized EIN and normalized plan type."""
    return to_spans(
        with_normalized_labels(with_standard_ein(plans), "plan_type"),
        "start_date",
        "end_date",
    )
