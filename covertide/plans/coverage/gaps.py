"""Coverage gaps per company and plan type. EINs and types are compared without normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.times import days_between
from covertide.operators.intervals import find_gaps, to_spans
from covertide.operators.joins import lookup_join
from covertide.operators.neighbours import with_adjacent_rows
from covertide.plans.usable_rows import LINE_KEYS
from covertide.sources.tables import Tables

# A plan that starts at most this many days after the previous one ended counts as a renewal.
GRACE_DAYS = 7

_TERM_COLUMNS = ("start_date", "end_date", "carrier_name")


def find_consecutive_gaps(plans: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Find plans that start more than `grace_days` after the preceding plan ended.

    Only adjacent rows are compared, so an earlier, longer plan doesn't close a gap; see
    `find_coverage_gaps` for that. `resuming_carrier` is the carrier of the plan that ends the gap,
    and `next_carrier` is the carrier of the plan after it.
    """
    sequenced_plans = with_adjacent_rows(
        plans.select(*LINE_KEYS, *_TERM_COLUMNS),
        LINE_KEYS,
        _TERM_COLUMNS,
        carry=["end_date", "carrier_name"],
    )
    return sequenced_plans.select(
        *LINE_KEYS,
        F.col("previous.end_date").alias("gap_start"),
        F.col("start_date").alias("gap_end"),
        days_between("previous.end_date", "start_date").alias("gap_length_days"),
        F.col("previous.carrier_name").alias("previous_carrier"),
        F.col("carrier_name").alias("resuming_carrier"),
        F.col("next.carrier_name").alias("next_carrier"),
    ).filter(F.col("gap_length_days") > grace_days)


def get_raw_plan_spans(plans: DataFrame) -> DataFrame:
    """Convert plans with a non-null EIN and plan type to day spans, without standardizing them."""
    keyed_plans = plans.filter(F.isnotnull("company_ein") & F.isnotnull("plan_type"))
    return to_spans(keyed_plans, "start_date", "end_date")


def with_gap_dates(gaps: DataFrame) -> DataFrame:
    """Convert the day numbers from `find_gaps` to `gap_start`, `gap_end` and `gap_length_days`."""
    other_columns = [
        name
        for name in gaps.columns
        if name not in (*LINE_KEYS, "ended_day", "resumed_day")
    ]
    return gaps.select(
        *LINE_KEYS,
        F.date_from_unix_date("ended_day").alias("gap_start"),
        F.date_from_unix_date("resumed_day").alias("gap_end"),
        (F.col("resumed_day") - F.col("ended_day"))
        .cast("bigint")
        .alias("gap_length_days"),
        *other_columns,
    )


def find_coverage_gaps(plans: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Find gaps that no plan covers, avoiding false positives from plans nested in longer ones."""
    gaps = find_gaps(
        get_raw_plan_spans(plans), LINE_KEYS, grace_days, label="carrier_name"
    )
    return with_gap_dates(gaps).withColumnsRenamed(
        {"ended_by": "previous_carrier", "resumed_by": "resuming_carrier"}
    )


def with_company_name(gaps: DataFrame, company_names: DataFrame) -> DataFrame:
    """Add `company_name` with a left join, since gaps of unregistered companies still matter."""
    return lookup_join(gaps, company_names, ["company_ein"])


def with_adjacent_plans(plans: DataFrame) -> DataFrame:
    """Return each plan with its previous and next plan and the days since the previous ended."""
    sequenced_plans = with_adjacent_rows(
        plans.select("row_id", *LINE_KEYS, *_TERM_COLUMNS),
        LINE_KEYS,
        [*_TERM_COLUMNS, "row_id"],
        carry=_TERM_COLUMNS,
    )
    return sequenced_plans.select(
        "row_id",
        *LINE_KEYS,
        F.col("previous.start_date").alias("prev_start_date"),
        F.col("previous.end_date").alias("prev_end_date"),
        F.col("previous.carrier_name").alias("previous_carrier"),
        F.col("next.carrier_name").alias("next_carrier"),
        days_between("previous.end_date", "start_date").alias("days_since_previous"),
    )


def plan_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plan with the previous and next plan of the same company and type."""
    return with_adjacent_plans(Tables(spark, data_dir).plans)


def coverage_gaps_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report only the gaps during which a company had no active plan of that type."""
    tables = Tables(spark, data_dir)
    return with_company_name(find_coverage_gaps(tables.plans), tables.company_names)
