"""Measure how many employees had no coverage, and for how long."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.times import utc_date
from covertide.operators.intervals import span_edges
from covertide.operators.joins import lookup_join, union_all
from covertide.operators.series import cumulative_window
from covertide.plans.load.cleaning import valid_rows
from covertide.plans.usable_rows import LINE_KEYS, get_plan_spans
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

NO_PLAN = "(none)"


def daily_hires(
    employees: DataFrame, lookup: DataFrame | None, period_start: date
) -> DataFrame:
    """Count hires (distinct emails) per company and `day` in the `hired` column.

    Employees whose start date is null or before `period_start` are counted on `period_start`.
    """
    effective_start = F.greatest(utc_date("start_date"), F.lit(period_start))
    return (
        valid_rows(employees, lookup)
        .groupBy("company_ein", "email")
        .agg(F.unix_date(F.min(effective_start)).alias("day"))
        .groupBy("company_ein", "day")
        .agg(F.count("*").alias("hired"))
    )


def employee_exposure(
    employees: DataFrame,
    plans: DataFrame,
    lookup: DataFrame | None,
    first: date,
    last: date,
) -> DataFrame:
    """Count uncovered days and affected employees per company, plan type and month.

    Only days with at least one employee count. A company is evaluated for each plan type it has
    ever held, or once, as never covered, if it has no plans. Employees are assumed never to leave.
    Headcount and coverage change only on hire dates and at plan boundaries, so this processes the
    intervals between those events rather than individual days.
    """
    period_start, period_end = (F.unix_date(F.lit(day)) for day in (first, last))
    hires = materialize(daily_hires(employees, lookup, first))
    plan_events = materialize(span_edges(get_plan_spans(plans), LINE_KEYS))
    hire_events = lookup_join(
        hires, plan_events.select(*LINE_KEYS).distinct(), ["company_ein"]
    )
    line_window = Window.partitionBy(*LINE_KEYS).orderBy("day")
    uncovered_intervals = (
        union_all([hire_events, plan_events])
        .fillna(0, ["hired", "opened", "closed"])
        .select(
            *LINE_KEYS,
            "day",
            F.least(F.lead("day").over(line_window) - 1, period_end).alias("until"),
            F.sum("hired").over(cumulative_window(line_window)).alias("staff"),
            F.sum(F.col("opened") - F.col("closed"))
            .over(cumulative_window(line_window))
            .alias("plans"),
        )
        .filter((F.col("plans") == 0) & (F.col("staff") > 0))
        .filter(F.col("day").between(period_start, F.col("until")))
    )
    interval_start = F.date_from_unix_date("day")
    interval_end = F.date_from_unix_date("until")
    months = F.sequence(
        F.trunc(interval_start, "month"), interval_end, F.expr("INTERVAL 1 MONTH")
    )
    uncovered_days = (
        F.datediff(
            F.least(interval_end, F.last_day("month")),
            F.greatest(interval_start, "month"),
        )
        + 1
    )
    return (
        uncovered_intervals.withColumn("month", F.explode(months))
        .groupBy(
            "company_ein",
            F.coalesce("plan_type", F.lit(NO_PLAN)).alias("plan_type"),
            "month",
        )
        .agg(
            F.sum(uncovered_days).cast("int").alias("exposed_days"),
            F.max("staff").alias("employees"),
            F.sum(uncovered_days * F.col("staff")).alias("employee_days"),
        )
    )


def uncovered_employee_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Count the employees and employee-days without coverage per company, plan type and month."""
    tables = Tables(spark, data_dir)
    return employee_exposure(tables.employees, tables.plans, tables.lookup, first, last)
