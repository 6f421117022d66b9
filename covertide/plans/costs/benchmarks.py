"""Claim cost benchmarks by headcount and industry, for comparing companies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.functions.text import normalize_label
from covertide.functions.times import utc_date
from covertide.operators.joins import lookup_join, union_all
from covertide.operators.series import cumulative_window
from covertide.plans.load.cleaning import deduplicate_claims, valid_rows
from covertide.plans.load.enrichment import Enricher
from covertide.plans.usable_rows import filter_costed_claims, with_standard_ein
from covertide.sources.tables import Tables


def monthly_cost_per_employee(
    claims: DataFrame, employees: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compute deduplicated claim cost per employee for each company and month.

    Headcount is the number of distinct employee emails with a start date in or before the month.
    The source has no termination dates, so headcount never decreases. Null start dates sort first,
    so those employees count in every month.
    """
    start_month = F.trunc(utc_date(F.min("start_date")), "month")
    hires = (
        valid_rows(employees, lookup)
        .groupBy("company_ein", "email")
        .agg(
            F.when(F.every(F.isnotnull("start_date")), start_month).alias(
                "service_month"
            )
        )
    )
    costs = filter_costed_claims(deduplicate_claims(claims)).select(
        "company_ein", F.trunc("service_date", "month").alias("service_month"), "cents"
    )
    monthly_totals = (
        union_all([costs, hires])
        .groupBy("company_ein", "service_month")
        .agg(
            from_cents(F.sum("cents")).alias("total_cost"),
            F.count("email").alias("joined"),
        )
    )
    company_window = Window.partitionBy("company_ein").orderBy(
        F.asc_nulls_first("service_month")
    )
    return (
        monthly_totals.withColumn(
            "headcount", F.sum("joined").over(cumulative_window(company_window))
        )
        .filter(F.isnotnull("total_cost"))
        .withColumn("cost_per_employee", F.try_divide("total_cost", "headcount"))
        .drop("joined")
    )


def cost_by_industry(
    claims: DataFrame, domains: DataFrame, enricher: Enricher
) -> DataFrame:
    """Sum yearly claim cost by industry and claim type, with `(all)` subtotals for each and both."""
    company_totals = (
        filter_costed_claims(with_standard_ein(claims))
        .groupBy(
            "company_ein",
            F.year("service_date").alias("service_year"),
            F.coalesce(normalize_label("claim_type"), F.lit("(none)")).alias(
                "claim_type"
            ),
        )
        .agg(F.count("*").alias("claim_count"), F.sum("cents").alias("cents"))
    )
    industries = enricher.company_facts(domains).select(
        "company_ein", "enrich_industry"
    )
    enriched = lookup_join(company_totals, industries, ["company_ein"]).withColumn(
        "industry", F.coalesce("enrich_industry", F.lit("Unknown"))
    )
    dimensions = ["industry", "claim_type"]
    grouping_sets = [
        ["service_year", *cols]
        for cols in (dimensions, ["industry"], ["claim_type"], [])
    ]
    return (
        enriched.groupingSets(grouping_sets, "service_year", *dimensions)
        .agg(
            F.sum("claim_count").alias("claim_count"),
            F.count_distinct("company_ein").alias("companies"),
            from_cents(F.sum("cents")).alias("total_cost"),
        )
        .fillna("(all)", dimensions)
    )


def cost_per_employee_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly claim cost per employee, using the cleaned sources."""
    tables = Tables(spark, data_dir)
    return monthly_cost_per_employee(tables.claims, tables.employees, tables.lookup)


def industry_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark yearly claim cost by industry and claim type, with subtotals."""
    tables = Tables(spark, data_dir)
    return cost_by_industry(
        tables.claims, tables.company_domains, Enricher(tables.provider)
    )
