"""Checks for EINs that conflict with the email domain or are missing from the company register."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import clean_ein, is_standard_ein
from covertide.operators.joins import lookup_join, union_all
from covertide.plans.load.cleaning import normalize_identifiers
from covertide.sources.tables import Tables

_ROW_COUNT_COLUMNS = {
    "employees": "employee_rows",
    "plans": "plan_rows",
    "claims": "claim_rows",
}


def find_ein_conflicts(employees: DataFrame, domains: DataFrame) -> DataFrame:
    """Count rows and distinct emails per registered domain and conflicting stated EIN."""
    domain_eins = domains.select(
        "company_domain", F.col("company_ein").alias("domain_ein")
    )
    normalized = normalize_identifiers(employees).withColumnRenamed(
        "company_ein", "stated_ein"
    )
    return (
        lookup_join(normalized, domain_eins, ["company_domain"], "inner")
        .filter(F.col("stated_ein") != F.col("domain_ein"))
        .groupBy("company_domain", "stated_ein", "domain_ein")
        .agg(
            F.count("*").alias("conflict_rows"),
            F.count_distinct("email").alias("conflict_emails"),
        )
    )


def find_unknown_employers(
    sources: Mapping[str, DataFrame], company_names: DataFrame
) -> DataFrame:
    """Return cleaned source EINs that are missing from `company_names`, with row counts per source.

    Rows are pre-aggregated by raw EIN, so each distinct value is cleaned only once per source.
    """
    raw_ein_counts = union_all(
        raw.groupBy("company_ein").agg(
            F.count("*").alias(_ROW_COUNT_COLUMNS[source]),
            F.min("received_on").alias("received_on"),
        )
        for source, raw in sources.items()
    )
    count_columns = [_ROW_COUNT_COLUMNS[source] for source in sources]
    return (
        raw_ein_counts.groupBy(clean_ein("company_ein").alias("company_ein"))
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns],
            F.min("received_on").alias("first_received_on"),
        )
        .filter(F.isnotnull("company_ein"))
        .join(
            company_names.select("company_ein", F.lit(True).alias("registered")),
            "company_ein",
            "left",
        )
        .filter(F.isnull("registered"))
        .select(
            "company_ein",
            is_standard_ein("company_ein").alias("well_formed"),
            *count_columns,
            "first_received_on",
        )
    )


def ein_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between stated and domain EINs, which the roster and load resolve differently."""
    tables = Tables(spark, data_dir)
    return find_ein_conflicts(tables.employees, tables.company_domains)


def unregistered_eins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List EINs missing from the register, which reports omit or show without a company name."""
    tables = Tables(spark, data_dir)
    return find_unknown_employers(tables.sources, tables.company_names)
