"""The gap, spike and roster reports, built from raw CSV files and written as sorted CSV."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.measures import SeverityLimits
from covertide.plans.costs.rolling import (
    WINDOW_DAYS,
    daily_totals,
    rename_costs_for_window,
)
from covertide.plans.costs.spikes import SPIKE_THRESHOLD, find_spikes
from covertide.plans.coverage.gaps import (
    GRACE_DAYS,
    find_consecutive_gaps,
    with_company_name,
)
from covertide.plans.roster.reconciliation import reconcile_roster
from covertide.sources.companies import Companies
from covertide.sources.csv_files import RawFiles, read_csv, write_csv


@dataclass(frozen=True)
class ReportSettings:
    """Thresholds used by the reports."""

    grace_days: int = GRACE_DAYS
    window_days: int = WINDOW_DAYS
    spike_limit: float = SPIKE_THRESHOLD
    severity_limits: SeverityLimits = SeverityLimits()


class ReportFailed(RuntimeError):
    """Raised when a report fails. Earlier reports are already written; later ones are skipped."""


def gap_report(
    plans: DataFrame, companies: Companies, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return gaps between consecutive plans, ordered by EIN, plan type and gap start date."""
    gaps = with_company_name(
        find_consecutive_gaps(plans, settings.grace_days), companies.names
    )
    sort_columns = ["company_ein", "plan_type", "gap_start", "gap_end"]
    return gaps.orderBy(*map(F.asc_nulls_last, sort_columns)).select(
        "company_name",
        "gap_start",
        "gap_end",
        "gap_length_days",
        "previous_carrier",
        "next_carrier",
    )


def spike_report(
    claims: DataFrame, companies: Companies, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return trailing cost spikes against the previous claim day, ordered by company and day."""
    spikes = find_spikes(
        daily_totals(claims),
        companies.names,
        settings.window_days,
        settings.spike_limit,
    )
    ordered = spikes.orderBy("company_name", "window_end", "company_ein").drop(
        "company_ein"
    )
    return rename_costs_for_window(ordered, settings.window_days)


def roster_report(
    employees: DataFrame,
    companies: Companies,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Return observed versus expected headcount, ordered by company name."""
    roster = reconcile_roster(employees, companies, settings.severity_limits)
    return roster.orderBy("company_name", "company_ein").drop("company_ein")


class Report(NamedTuple):
    """A report's input source and the function that builds it."""

    source: str
    build: Callable[[DataFrame, Companies, ReportSettings], DataFrame]


# Keyed by output folder name, in execution order.
REPORTS = {
    "sql_gaps": Report("plans", gap_report),
    "sql_spikes": Report("claims", spike_report),
    "sql_roster": Report("employees", roster_report),
}


def run_reports(
    spark: SparkSession,
    files: RawFiles,
    companies: Companies,
    output: str,
    report_names: Iterable[str] = tuple(REPORTS),
    settings: ReportSettings = ReportSettings(),
) -> dict[str, DataFrame]:
    """Overwrite `<output>/<name>` with each report and return the written reports by name.

    Each report is a folder of CSV files whose rows are sorted when read in file name order. Each
    source is also registered as the temp view `<source>_raw` for ad hoc SQL queries. The first
    failure, such as an unparseable date, aborts the run with `ReportFailed`.
    """
    results = {}
    for name, report in [(name, REPORTS[name]) for name in report_names]:
        view_name = f"{report.source}_raw"
        path = f"{output}/{name}"
        try:
            raw_df = files.read(spark, report.source)
            raw_df.createOrReplaceTempView(view_name)
            report_df = report.build(raw_df, companies, settings)
            write_csv(report_df, path, replace=True)
        except Exception as error:
            raise ReportFailed(f"The report {name} failed.") from error
        results[name] = read_csv(spark, path, report_df.schema)
    return results
