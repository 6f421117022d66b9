"""Claims that fall outside a company's coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.operators.intervals import find_gaps, merge_spans
from covertide.operators.joins import lookup_join, union_all
from covertide.operators.series import cumulative_window
from covertide.plans.coverage.gaps import GRACE_DAYS, with_gap_dates
from covertide.plans.usable_rows import (
    LINE_KEYS,
    filter_costed_claims,
    key_claims_by_line,
    get_plan_spans,
)
from covertide.sources.tables import Tables


def find_uncovered_claims(plans: DataFrame, claims: DataFrame) -> DataFrame:
    """Return claims whose service date no plan of that company and type covers, with a `reason`.

    Plans are merged into one array of periods per coverage line, so each claim joins to a single
    row. Merged periods never overlap or adjoin, so the array size is bounded by the date range
    regardless of the number of plans.
    """
    coverage_by_line = (
        merge_spans(get_plan_spans(plans), LINE_KEYS)
        .groupBy(*LINE_KEYS)
        .agg(
            F.min("first_day").alias("covered_from"),
            F.max("last_day").alias("covered_to"),
            F.collect_list(F.struct("first_day", "last_day")).alias("periods"),
        )
    )
    day = F.col("day")
    is_covered = F.exists(
        "periods", lambda span: day.between(span["first_day"], span["last_day"])
    )
    reason = (
        F.when(F.isnull("periods"), "no_plan")
        .when(day < F.col("covered_from"), "before_first")
        .when(day > F.col("covered_to"), "after_last")
        .when(~is_covered, "between_plans")
    )
    claim_type = F.col("plan_type").alias("claim_type")
    return (
        lookup_join(key_claims_by_line(claims), coverage_by_line, LINE_KEYS)
        .select(
            "row_id", "company_ein", claim_type, "service_date", reason.alias("reason")
        )
        .filter(F.isnotnull("reason"))
    )


def compute_gap_costs(
    plans: DataFrame, claims: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return each coverage gap with the count and cost of claims incurred strictly inside it.

    Each gap is unioned into its line's daily cost series as a marker row on its first uncovered
    day, so gaps without claims are retained. Its bounds are then forward-filled to later days.
    """
    gaps = find_gaps(get_plan_spans(plans), LINE_KEYS, max(grace_days, 1))
    gap_markers = gaps.withColumn("day", F.col("ended_day") + 1)
    timeline = (
        union_all(
            [
                filter_costed_claims(key_claims_by_line(claims)).select(
                    *LINE_KEYS, "day", "cents"
                ),
                gap_markers,
            ]
        )
        .groupBy(*LINE_KEYS, "day")
        .agg(
            F.count("cents").alias("claim_count"),
            F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"),
            F.max("ended_day").alias("ended_day"),
            F.max("resumed_day").alias("resumed_day"),
        )
    )
    running_window = cumulative_window(Window.partitionBy(*LINE_KEYS).orderBy("day"))
    bounds = ["ended_day", "resumed_day"]
    return with_gap_dates(
        timeline.withColumns(
            {bound: F.max(bound).over(running_window) for bound in bounds}
        )
        .filter(F.col("day") < F.col("resumed_day"))
        .groupBy(*LINE_KEYS, *bounds)
        .agg(
            F.sum("claim_count").alias("claim_count"),
            from_cents(F.sum("cents")).alias("exposed_cost"),
        )
    )


def claims_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims incurred while the company had no plan of that type, with the reason for each."""
    tables = Tables(spark, data_dir)
    return find_uncovered_claims(tables.plans, tables.claims)


def gap_claim_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the claims incurred during each coverage gap."""
    tables = Tables(spark, data_dir)
    return compute_gap_costs(tables.plans, tables.claims)
