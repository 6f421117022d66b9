"""Count each company's employees and classify the deviation from its contracted headcount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import (
    compact_ein,
    loose_email_domain,
    normalize_email,
)
from covertide.functions.measures import SeverityLimits, relative_change, severity
from covertide.functions.text import matches
from covertide.plans.load.cleaning import resolve_ein, valid_rows
from covertide.plans.load.enrichment import Enricher
from covertide.sources.companies import Companies
from covertide.sources.tables import Tables


def get_roster_members(employees: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the employee rows counted in the roster, with a normalised `email` and resolved EIN.

    Any non-null email counts, even a malformed one. A registered domain takes precedence over
    the row's own EIN.
    """
    normalized = (
        employees.filter(F.isnotnull("email"))
        .withColumns(
            {
                "email": normalize_email("email"),
                "company_ein": compact_ein("company_ein"),
            }
        )
        .withColumn("company_domain", loose_email_domain("email"))
    )
    return resolve_ein(normalized, domains, prefer="domain").filter(
        F.isnotnull("company_ein")
    )


def count_distinct_emails(members: DataFrame) -> DataFrame:
    """Count distinct emails per company as `observed`.

    Spark deduplicates by company and email first, which spreads a hot key across partitions.
    """
    return members.groupBy("company_ein").agg(
        F.count_distinct("email").alias("observed")
    )


def grade_headcounts(
    observed_counts: DataFrame,
    companies: Companies,
    limits: SeverityLimits = SeverityLimits(),
) -> DataFrame:
    """Assign a severity to every registered company that has an expected headcount.

    A company with no observed employees gets a count of 0. Its severity is `Unknown`, as it is
    when the expected headcount is 0: both are more likely missing data than a real discrepancy.
    """
    return (
        companies.names.select("company_ein", "company_name")
        .join(companies.expected.select("company_ein", "expected"), "company_ein")
        .join(observed_counts, "company_ein", "left")
        .withColumn("pct_diff", relative_change(F.col("observed"), F.col("expected")))
        .withColumn("severity", severity(F.col("pct_diff"), limits))
        .fillna(0, ["observed"])
    )


def reconcile_roster(
    employees: DataFrame,
    companies: Companies,
    limits: SeverityLimits = SeverityLimits(),
) -> DataFrame:
    """Return expected and observed headcount, relative difference and severity per company."""
    observed_counts = count_distinct_emails(
        get_roster_members(employees, companies.domains)
    )
    return grade_headcounts(observed_counts, companies, limits)


def compare_headcounts(
    employees: DataFrame, companies: Companies, lookup: DataFrame, enricher: Enricher
) -> DataFrame:
    """Compare the headcounts from the roster, the load job and the enrichment provider.

    The roster prefers the email domain and the load prefers the row's own EIN, so they can differ.
    """
    roster_counts = reconcile_roster(employees, companies).withColumnsRenamed(
        {"observed": "roster_observed", "severity": "roster_severity"}
    )
    load_counts = count_distinct_emails(valid_rows(employees, lookup))
    value = F.col("enrich_headcount")
    provider_counts = enricher.company_facts(companies.domains).select(
        "company_ein",
        F.when(matches(value, "[0-9]{1,9}"), value.cast("bigint")).alias(
            "provider_headcount"
        ),
    )
    return (
        roster_counts.join(load_counts, "company_ein", "left")
        .join(provider_counts, "company_ein", "left")
        .select(
            "company_ein",
            "expected",
            "roster_observed",
            "roster_severity",
            F.coalesce("observed", F.lit(0)).alias("clean_observed"),
            severity(relative_change(F.col("observed"), F.col("expected"))).alias(
                "clean_severity"
            ),
            "provider_headcount",
        )
    )


def headcount_sources_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's headcount and severity across sources."""
    tables = Tables(spark, data_dir)
    enricher = Enricher(tables.provider)
    return compare_headcounts(
        tables.employees, tables.companies, tables.lookup, enricher
    )
