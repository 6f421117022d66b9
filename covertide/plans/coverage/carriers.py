"""Plan renewals, carrier switches and claim cost attribution by carrier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents, relative_change
from covertide.functions.text import normalize_label
from covertide.functions.times import days_between
from covertide.operators.intervals import day_to_date, with_covering_priority
from covertide.operators.joins import union_all
from covertide.operators.neighbours import with_adjacent_rows
from covertide.operators.series import range_sum
from covertide.plans.coverage.gaps import GRACE_DAYS
from covertide.plans.usable_rows import (
    LINE_KEYS,
    filter_costed_claims,
    aggregate_daily_line_costs,
    key_claims_by_line,
    get_plan_spans,
    with_normalized_labels,
    with_standard_ein,
)
from covertide.sources.tables import Tables


def plan_transitions(plans: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return each distinct plan that has a successor, with adjacent plans in `previous` and `next`.

    `row_id` is the minimum across the plan's duplicate rows. `lapsed` is true if the next plan
    started after the grace period, and null if the current plan has no end date.
    """
    term_cols = ["start_date", "end_date", "carrier_name"]
    distinct_plans = (
        with_normalized_labels(with_standard_ein(plans), "plan_type", "carrier_name")
        .filter(F.isnotnull("start_date"))
        .groupBy(*LINE_KEYS, *term_cols)
        .agg(F.min("row_id").alias("row_id"))
    )
    return (
        with_adjacent_rows(
            distinct_plans,
            LINE_KEYS,
            term_cols,
            term_cols,
            slice_by=F.col("start_date"),
        )
        .filter(F.isnotnull("next"))
        .withColumn("lapsed", days_between("end_date", "next.start_date") > grace_days)
    )


def carrier_flows(plans: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Count all transitions and those with a coverage gap, per plan type and carrier pair.

    `share` is the pair's fraction of the outgoing carrier's transitions for that plan type.
    """
    flows = (
        plan_transitions(plans, grace_days)
        .groupBy(
            "plan_type",
            F.col("carrier_name").alias("from_carrier"),
            F.col("next.carrier_name").alias("to_carrier"),
        )
        .agg(
            F.count("*").alias("handovers"), F.count_if("lapsed").alias("gap_handovers")
        )
    )
    total_outgoing = F.sum("handovers").over(
        Window.partitionBy("plan_type", "from_carrier")
    )
    return flows.withColumn("share", F.col("handovers") / total_outgoing)


def cost_around_switches(
    plans: DataFrame, claims: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compare claim cost in the `window_days` before and after each carrier switch.

    The switch date counts towards the later window. Switches are unioned with each coverage line's
    daily cost series to avoid a range join.
    """
    switches = (
        plan_transitions(plans)
        .filter(F.col("carrier_name") != F.col("next.carrier_name"))
        .select(
            *LINE_KEYS,
            F.unix_date("next.start_date").alias("day"),
            F.lit(True).alias("is_switch"),
        )
    )
    timeline = (
        union_all(
            [
                filter_costed_claims(key_claims_by_line(claims)).select(
                    *LINE_KEYS, "day", "cents"
                ),
                switches,
            ]
        )
        .groupBy(*LINE_KEYS, "day")
        .agg(F.sum("cents").alias("cents"), F.bool_or("is_switch").alias("is_switch"))
    )
    line_window = Window.partitionBy(*LINE_KEYS).orderBy("day")
    return (
        timeline.withColumns(
            {
                "before": range_sum("cents", line_window, -window_days, -1),
                "after": range_sum("cents", line_window, 0, window_days - 1),
            }
        )
        .filter("is_switch")
        .select(
            *LINE_KEYS,
            day_to_date("day").alias("switch_date"),
            from_cents("before").alias("cost_before"),
            from_cents("after").alias("cost_after"),
            relative_change(F.col("after"), F.col("before")).alias("pct_change"),
        )
    )


def cost_by_carrier(plans: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate monthly claim cost by the carrier in force on each claim's service date.

    When plans overlap, the latest start date takes priority, then the highest `row_id`. Claims
    with no active plan are grouped under `(uncovered)`.
    """
    carrier = F.coalesce(normalize_label("carrier_name"), F.lit("(unnamed)")).alias(
        "carrier"
    )
    attributed_costs = with_covering_priority(
        aggregate_daily_line_costs(claims),
        get_plan_spans(plans),
        LINE_KEYS,
        F.struct("first_day", "row_id", carrier),
    )
    return attributed_costs.groupBy(
        F.coalesce("cover.carrier", F.lit("(uncovered)")).alias("carrier"),
        F.col("plan_type").alias("claim_type"),
        F.trunc(day_to_date("day"), "month").alias("service_month"),
    ).agg(
        F.sum("claim_count").alias("claim_count"),
        from_cents(F.sum("cents")).alias("total_cost"),
    )


def carrier_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count renewals and carrier switches, and how many of them had a coverage gap."""
    return carrier_flows(Tables(spark, data_dir).plans)


def cost_around_carrier_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim cost in the 90 days before and after each carrier switch."""
    tables = Tables(spark, data_dir)
    return cost_around_switches(tables.plans, tables.claims)


def carrier_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total claim cost by carrier in force, claim type and service month."""
    tables = Tables(spark, data_dir)
    return cost_by_carrier(tables.plans, tables.claims)
