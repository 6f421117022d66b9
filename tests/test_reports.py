"""Test boundary conditions of the gap, spike and roster reports, and the job that writes them."""

import csv
from pathlib import Path

import pytest

from covertide.functions.measures import SeverityLimits
from covertide.operators.joins import union_all
from covertide.plans.coverage.gaps import find_coverage_gaps
from covertide.plans.reports.suite import (
    ReportFailed,
    ReportSettings,
    gap_report,
    roster_report,
    run_reports,
    spike_report,
)
from covertide.sources.companies import Companies
from covertide.sources.csv_files import RawFiles, write_csv
from covertide.sources.tables import Tables
from tests.support import (
    EIN_A,
    EIN_B,
    EIN_C,
    assert_same_rows,
    day,
    get_physical_plan,
    raw,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def companies(spark):
    return Companies.of(
        spark,
        names=[(EIN_A, "Ash"), (EIN_B, "Birch")],
        domains=[("ash.example", EIN_A), ("ash.test", EIN_A)],
        expected=[(EIN_A, 2), (EIN_B, 1), (EIN_C, 1)],
    )


def plans(spark, *periods, **fields):
    rows = [
        {
            "start_date": day(start),
            "end_date": day(end),
            "carrier_name": carrier,
            **fields,
        }
        for start, end, carrier in periods
    ]
    return raw(spark, "plans", rows)


def claims(spark, *costs, **fields):
    rows = [
        {"service_date": day(service_day), "amount": cost, **fields}
        for service_day, cost in costs
    ]
    return raw(spark, "claims", rows)


def records(directory: Path) -> list[dict]:
    file_lines = [
        file.read_text().splitlines(keepends=True)
        for file in sorted(directory.glob("*.csv"))
    ]
    return [record for lines in file_lines for record in csv.DictReader(lines)]


def test_gap_report_applies_grace_period_and_reports_carrier_after_resuming_plan(
    spark, companies
):
    plans_df = plans(spark, (0, 30, "A"), (37, 60, "B"), (68, 90, "C"), (91, 99, "D"))
    assert collect_sorted_rows(gap_report(plans_df, companies)) == [
        ("Ash", day(60), day(68), 8, "B", "D")
    ]
    assert gap_report(plans_df, companies, ReportSettings(grace_days=6)).count() == 2


def test_nested_plans_produce_gap_only_when_comparing_adjacent_rows(spark, companies):
    plans_df = plans(
        spark, (0, 364, "A"), (60, 69, "B"), (152, 181, "C"), company_ein=EIN_C
    )
    assert collect_sorted_rows(gap_report(plans_df, companies)) == [
        (None, day(69), day(152), 83, "B", None)
    ]
    assert find_coverage_gaps(plans_df).isEmpty()


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        ([(0, 0.1), (1, 0.2)], []),
        ([(0, 100.0), (1, 200.01)], [(100.0, 300.01)]),
        ([(0, 100.0), (89, 250.0)], [(100.0, 350.0)]),
        ([(0, 100.0), (90, 250.0)], []),
        ([(0, 100.0), (365, 400.0)], [(100.0, 400.0)]),
        ([(0, 5.0), (0, -5.0), (1, 400.0)], []),
        ([(0, -10.0), (1, -50.0)], [(-10.0, -60.0)]),
        ([(0, 1.0), (1, float("nan")), (2, None)], []),
    ],
)
def test_spike_boundaries(spark, companies, costs, expected):
    report_df = spike_report(claims(spark, *costs), companies)
    assert (
        collect_sorted_rows(report_df, "prev_90d_cost", "current_90d_cost") == expected
    )


def test_spike_report_uses_custom_window_and_threshold_and_requires_company_name(
    spark, companies
):
    costs = [(0, 100.0), (7, 160.0)]
    weekly_settings = ReportSettings(window_days=7, spike_limit=0.5)
    report_df = spike_report(claims(spark, *costs), companies, weekly_settings)
    assert collect_sorted_rows(report_df, "window_start", "current_7d_cost") == [
        (day(1), 160.0)
    ]
    assert spike_report(
        claims(spark, *costs, company_ein=EIN_C), companies, weekly_settings
    ).isEmpty()


def test_roster_report_prefers_domain_match_and_deduplicates_emails(spark, companies):
    emails = [
        "kim@ash.example",
        " KIM@ash.example",
        "lee@ash.test",
        "not an address",
        "",
        None,
    ]
    employees_df = raw(
        spark, "employees", [{"email": email, "company_ein": EIN_B} for email in emails]
    )
    assert collect_sorted_rows(roster_report(employees_df, companies)) == [
        ("Ash", 2, 2, 0.0, "Low"),
        ("Birch", 1, 2, 1.0, "High"),
    ]
    strict_settings = ReportSettings(severity_limits=SeverityLimits(0.0, 0.1, 0.9))
    severities = collect_sorted_rows(
        roster_report(employees_df, companies, strict_settings),
        "company_name",
        "severity",
    )
    assert severities == [("Ash", "Medium"), ("Birch", "Critical")]


def test_roster_severity_is_unknown_without_observed_employees(spark, companies):
    report_df = roster_report(raw(spark, "employees", []), companies)
    assert collect_sorted_rows(report_df) == [
        ("Ash", 2, 0, None, "Unknown"),
        ("Birch", 1, 0, None, "Unknown"),
    ]


def test_spike_report_prunes_columns_and_pushes_down_filters(spark, small_dir):
    tables = Tables(spark, small_dir)
    plan = get_physical_plan(spike_report(tables.claims, tables.companies))
    assert (
        "ReadSchema: struct<company_ein:string,service_date:date,amount:double>" in plan
    )
    assert "IsNotNull(service_date)" in plan


def test_run_reports_sorts_and_overwrites_output(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    files = RawFiles.in_folder(str(tmp_path))
    for source, df in tables.sources.items():
        write_csv(df, files.locations[source])
    output_dir = tmp_path / "output"
    run_reports(spark, files, tables.companies, str(output_dir), ["sql_spikes"])
    assert [path.name for path in output_dir.iterdir()] == ["sql_spikes"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports = run_reports(spark, files, tables.companies, str(output_dir))

    assert_same_rows(
        reports["sql_spikes"], spike_report(tables.claims, tables.companies)
    )
    spikes = [
        (row["company_name"], row["window_end"])
        for row in records(output_dir / "sql_spikes")
    ]
    assert spikes == sorted(spikes)
    names = [row["company_name"] for row in records(output_dir / "sql_roster")]
    assert names == sorted(names)
    assert spark.table("plans_raw").count() == tables.plans.count()


def test_gap_output_is_sorted_by_ein_plan_type_and_start_with_nulls_last(
    spark, companies, tmp_path
):
    group_keys = [
        (None, "Dental"),
        (EIN_B, "Dental"),
        *[(EIN_A, x) for x in (None, "Vision", "Dental")],
    ]
    plans_df = union_all(
        plans(
            spark,
            *[(x, x, f"{i}/{x}") for x in (40, 0, 20)],
            company_ein=ein,
            plan_type=plan_type,
        )
        for i, (ein, plan_type) in enumerate(group_keys)
    )
    files = RawFiles.in_folder(str(tmp_path))
    write_csv(plans_df, files.locations["plans"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_reports(spark, files, companies, str(tmp_path), ["sql_gaps"])
    previous_carriers = [
        row["previous_carrier"] for row in records(tmp_path / "sql_gaps")
    ]
    assert previous_carriers == "4/0 4/20 3/0 3/20 2/0 2/20 1/0 1/20 0/0 0/20".split()


# Intentionally malformed records, most of which the report would otherwise filter out.
@pytest.mark.parametrize(
    "record",
    [
        ",2024-01-01,ten",
        f"{EIN_A},,ten",
        ",2024-02-30,1",
        f"{EIN_A},2024-01-01,120d",
        "short",
    ],
)
def test_malformed_value_in_any_row_fails_report(spark, companies, tmp_path, record):
    (tmp_path / "claims_raw.csv").write_text(
        f"company_ein,service_date,amount\n{record}\n"
    )
    files = RawFiles.in_folder(str(tmp_path))
    with pytest.raises(ReportFailed) as exc_info:
        run_reports(spark, files, companies, str(tmp_path), ["sql_spikes"])
    assert "USER_RAISED_EXCEPTION" in str(exc_info.value.__cause__)


# Intentionally malformed values.
@pytest.mark.parametrize("missing_values", [(), ("NA",)])
@pytest.mark.parametrize("bad_values", ["2024-02-30,10", "2024-01-01,ten"])
def test_run_reports_fails_fast_on_malformed_value_and_preserves_previous_output(
    spark, companies, tmp_path, bad_values, missing_values
):
    header = "company_ein,service_date,amount\n"
    valid_records = f"{EIN_A},2024-01-01,1\n{EIN_A},2024-01-02,9\n"
    (tmp_path / "claims_raw.csv").write_text(header + valid_records)
    files = RawFiles.in_folder(str(tmp_path), missing_values=missing_values)
    output_dir = tmp_path / "output"
    run_reports(spark, files, companies, str(output_dir), ["sql_spikes"])

    (tmp_path / "claims_raw.csv").write_text(f"{header}{EIN_A},{bad_values}\n")
    with pytest.raises(ReportFailed, match="sql_spikes"):
        run_reports(
            spark, files, companies, str(output_dir), ["sql_spikes", "sql_roster"]
        )
    assert [path.name for path in output_dir.iterdir()] == ["sql_spikes"]
    assert [row["pct_change"] for row in records(output_dir / "sql_spikes")] == ["9.0"]
