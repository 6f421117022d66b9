"""Scorecard that summarises all three reports in one row per registered company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.plans.costs.rolling import daily_totals, trailing_costs
from covertide.plans.coverage.gaps import find_consecutive_gaps
from covertide.plans.reports.suite import ReportSettings
from covertide.plans.roster.reconciliation import reconcile_roster
from covertide.sources.companies import Companies
from covertide.sources.tables import Tables


def build_scorecard(
    plans: DataFrame,
    claims: DataFrame,
    employees: DataFrame,
    companies: Companies,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Build the scorecard, aggregating each metric to one row per EIN to avoid join fan-out."""
    gap_metrics = (
        find_consecutive_gaps(plans, settings.grace_days)
        .groupBy("company_ein")
        .agg(
            F.count("*").alias("gap_count"), F.sum("gap_length_days").alias("gap_days")
        )
    )
    spike_day = F.when(F.col("pct_change") > settings.spike_limit, F.col("window_end"))
    cost_metrics = (
        trailing_costs(daily_totals(claims), settings.window_days)
        .groupBy("company_ein")
        .agg(
            F.count(spike_day).alias("spike_count"),
            F.max(spike_day).alias("last_spike_day"),
            from_cents(F.sum("cents")).alias("total_cost"),
        )
    )
    roster = reconcile_roster(employees, companies, settings.severity_limits)
    return (
        companies.names.join(gap_metrics, "company_ein", "left")
        .join(cost_metrics, "company_ein", "left")
        .join(
            roster.select("company_ein", "observed", "severity"), "company_ein", "left"
        )
        .fillna(0, ["gap_count", "gap_days", "spike_count", "total_cost"])
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage gaps, cost spikes, total claim cost and roster severity per company."""
    tables = Tables(spark, data_dir)
    return build_scorecard(
        tables.plans, tables.claims, tables.employees, tables.companies
    )
