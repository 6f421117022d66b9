"""Test each query on small synthetic inputs against hand-calculated expected results.

Expected values are derived from each query's requirements, so they catch logic errors
that a query and its reference SQL could share.
"""

from datetime import date
from math import e, sqrt

import pyarrow.parquet as pq
import pytest

from covertide import schemas
from covertide.cli import find_queries
from tests.support import (
    EIN_A,
    EIN_B,
    EIN_C,
    create_arrow_table,
    day,
    build_raw_rows,
    collect_sorted_rows,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
LOOKUP_TABLES = {
    "company_names": (schemas.COMPANY_NAMES, [(EIN_A, "Ash"), (EIN_B, "Birch")]),
    "company_domains": (schemas.COMPANY_DOMAINS, [("shop.example", EIN_A)]),
    "expected_roster": (schemas.EXPECTED_ROSTER, [(EIN_A, 2)]),
    "lookup_files": (
        schemas.LOOKUP_FILES,
        [(1, JAN, f'{{"shop.example": "{EIN_B}"}}')],
    ),
    "provider_responses": (
        schemas.PROVIDER_RESPONSES,
        [(1, "shop.example", 200, '{"industry": "Retail", "headcount": 7}')],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on partial raw rows and the lookup tables, and return the selected columns."""

    def run_query(
        name: str, columns: str, options: dict | None = None, **inputs
    ) -> list[tuple]:
        tables = {
            name: (schema, inputs.get(name, rows))
            for name, (schema, rows) in LOOKUP_TABLES.items()
        }
        for source in schemas.SOURCES:
            rows = build_raw_rows(source, inputs.get(source, []))
            tables[f"{source}_raw"] = (
                schemas.to_ddl(schemas.get_raw_columns(source)),
                rows,
            )
        for table, (schema, rows) in tables.items():
            pq.write_table(
                create_arrow_table(schema, rows), tmp_path / f"{table}.parquet"
            )
        result = find_queries()[name](spark, str(tmp_path), **options or {})
        return collect_sorted_rows(result, *columns.split())

    return run_query


def make_claim(service_day, amount=100.0, **fields):
    return {"service_date": day(service_day), "amount": amount, **fields}


def make_plan(start, end, carrier="Alder", **fields):
    return {
        "start_date": day(start),
        "end_date": day(end),
        "carrier_name": carrier,
        **fields,
    }


def staff(*names, domain="shop.example", **fields):
    return [{"email": f"{name}@{domain}", **fields} for name in names]


def test_rolling_cost_excludes_claims_after_90_days(run):
    claims = [make_claim(0, 10), make_claim(89, 20), make_claim(90, 5)]
    actual = run(
        "rolling_claim_cost", "window_end current_90d_cost prev_90d_cost", claims=claims
    )
    assert sorted(actual) == [(day(0), 10, None), (day(89), 30, 10), (day(90), 25, 30)]


def test_detects_prior_period_spikes_and_groups_into_episodes(run):
    # The trailing costs are 400, 450, 250 and 350, against a baseline of 100 from day 0.
    claims = [
        make_claim(0),
        make_claim(100, 400),
        make_claim(105, 50),
        make_claim(110, -200),
        make_claim(120),
    ]
    spikes = run("cost_spikes_prior_period", "window_end pct_change", claims=claims)
    assert spikes == [(day(100), 3), (day(105), 3.5), (day(120), 2.5)]
    assert run(
        "spike_episodes", "first_day spike_days peak_day peak_90d_cost", claims=claims
    ) == [
        (day(100), 2, day(105), 450),
        (day(120), 1, day(120), 350),
    ]


def test_ranks_top_three_claims_per_spike(run):
    claims = [make_claim(0), make_claim(9, 50), make_claim(9, 750), make_claim(9)]
    actual = run("spike_top_claims", "claim_rank row_id share_of_window", claims=claims)
    assert actual == [(1, 2, 0.75), (2, 0, 0.1), (3, 3, 0.1)]


def test_cleaning_removes_spike_caused_by_duplicate(run):
    claims = [
        make_claim(0),
        make_claim(1, 150),
        make_claim(1, 150),
        make_claim(2, 750, company_ein="100000001"),
    ]
    actual = run("cleaning_effect_on_spikes", "window_end found_in", claims=claims)
    assert actual == [(day(1), "raw_only"), (day(2), "clean_only")]


def test_double_billing_requires_different_claim_id_within_three_days(run):
    billed = [(1, 0), (1, 0), (2, 3), (3, 7)]
    claims = [
        make_claim(service_day, claim_id=claim_id) for claim_id, service_day in billed
    ]
    actual = run(
        "double_billing_suspects", "claim_id earlier_claim_id days_apart", claims=claims
    )
    assert actual == [(2, 1, 3)]


def test_lag_triangle_accumulates_cost_by_calendar_month_received(run):
    claims = [
        make_claim(30, 25, received_on=day(30)),
        make_claim(30, 75, received_on=FEB),
        make_claim(5),
    ]
    actual = run(
        "claim_lag_triangle", "lag_months cumulative_cost share_known", claims=claims
    )
    assert actual == [(0, 25, 0.25), (1, 100, 1)]


def test_cost_per_employee_uses_month_end_headcount(run):
    employees = [*staff("a", "a"), *staff("b", start_date="2024-02-29")]
    columns = "service_month headcount cost_per_employee"
    actual = run(
        "cost_per_employee_month",
        columns,
        claims=[make_claim(0), make_claim(31)],
        employees=employees,
    )
    assert actual == [(JAN, 1, 100), (FEB, 2, 50)]


def test_industry_subtotals(run):
    claims = [make_claim(0, 10), make_claim(0, 20), make_claim(0, 5, company_ein=EIN_B)]
    actual = run(
        "industry_cost_rollup",
        "industry claim_type companies total_cost",
        claims=claims,
    )
    totals = [("(all)", 2, 35), ("Retail", 1, 30), ("Unknown", 1, 5)]
    assert actual == [
        (industry, claim_type, *metrics)
        for industry, *metrics in totals
        for claim_type in ("(all)", "medical")
    ]


def test_flags_large_claim_as_outlier(run):
    claims = [make_claim(0, 1.0)] * 16 + [make_claim(0, e**17)]
    (actual,) = run("claim_amount_outliers", "row_id usual_amount score", claims=claims)
    assert actual == pytest.approx((16, e, sqrt(16)))


def test_coverage_queries_handle_nested_and_adjacent_plans(run):
    plans = [
        make_plan(0, 50),
        make_plan(5, 9, "Beech"),
        make_plan(51, 60, "Cedar"),
        make_plan(70, 80, "Larch"),
    ]
    actual = run("plan_sequence", "row_id days_since_previous", plans=plans)
    assert dict(actual) == {0: None, 1: -45, 2: 42, 3: 10}
    actual = run(
        "coverage_gaps_merged",
        "gap_start previous_carrier resuming_carrier",
        plans=plans,
    )
    assert actual == [(day(60), "Cedar", "Larch")]
    assert run("coverage_periods", "covered_days plan_rows", plans=plans) == [
        (11, 1),
        (61, 3),
    ]
    assert run("plan_overlaps", "overlap_start overlap_end", plans=plans) == [
        (day(5), day(9))
    ]


def test_classifies_claims_at_coverage_boundaries(run):
    inputs = {
        "plans": [make_plan(0, 10), make_plan(20, 30, None)],
        "claims": [
            make_claim(service_day, service_day)
            for service_day in (-1, 10, 11, 19, 20, 31)
        ],
    }
    assert run("gap_claim_exposure", "claim_count exposed_cost", **inputs) == [(2, 30)]
    assert dict(run("claims_outside_coverage", "row_id reason", **inputs)) == {
        **{0: "before_first", 5: "after_last"},
        **{2: "between_plans", 3: "between_plans"},
    }
    costs = run("carrier_monthly_cost", "service_month carrier total_cost", **inputs)
    january_costs = {carrier: cost for month, carrier, cost in costs if month == JAN}
    assert january_costs == {"alder": 10, "(uncovered)": 30, "(unnamed)": 20}


def test_renewal_and_carrier_switch_after_gap(run):
    plans = [make_plan(0, 9), make_plan(10, 19), make_plan(100, 200, "Beech")]
    actual = run(
        "carrier_switches", "to_carrier handovers gap_handovers share", plans=plans
    )
    assert actual == [("alder", 1, 0, 0.5), ("beech", 1, 1, 0.5)]
    claims = [
        make_claim(9, 1),
        make_claim(10, 40),
        make_claim(100, 10),
        make_claim(189, 50),
        make_claim(190, 2),
    ]
    columns = "cost_before cost_after pct_change"
    assert run("cost_around_carrier_switch", columns, plans=plans, claims=claims) == [
        (40, 60, 0.5)
    ]


def test_companies_gained_and_lost(run):
    plans = [
        make_plan(-5, 0),
        make_plan(-5, 0),
        make_plan(2, 9, company_ein=EIN_B, received_on=day(2)),
    ]
    columns = "calendar_day covered_companies gained lost"
    actual = run("covered_companies_by_day", columns, plans=plans)
    assert actual == [(day(0), 1, 0, 0), (day(1), 0, 0, 1), (day(2), 1, 1, 0)]


def test_flags_coverage_expiring_within_60_days_without_contiguous_renewal(run):
    plans = [
        make_plan(-9, 60),
        make_plan(62, 99),
        make_plan(-9, 61, plan_type="Vision"),
    ]
    plans += [
        make_plan(-9, 5, plan_type="Dental"),
        make_plan(6, 99, plan_type="Dental"),
    ]
    actual = run("expiring_coverage", "plan_type days_left resumes_on", plans=plans)
    assert actual == [("medical", 60, day(62))]


def test_uncovered_employee_days_use_daily_headcount(run):
    employees = [*staff("a", "a"), *staff("b", start_date="2024-01-31")]
    employees += staff("c", company_ein=EIN_B, start_date="2024-02-28")
    plans = [make_plan(-9, 28), make_plan(33, 99)]
    period = {"first": JAN, "last": MAR}
    assert run(
        "uncovered_employee_days", "", period, employees=employees, plans=plans
    ) == [
        (EIN_A, "medical", JAN, 2, 2, 3),
        (EIN_A, "medical", FEB, 2, 2, 4),
        (EIN_B, "(none)", FEB, 2, 1, 2),
        (EIN_B, "(none)", MAR, 1, 1, 1),
    ]


def test_scorecard_joins_do_not_fan_out(run):
    inputs = {
        "plans": [make_plan(0, 1), make_plan(11, 12), make_plan(32, 33)],
        "claims": [make_claim(0, 1), make_claim(1, 9), make_claim(2, 90)],
        "employees": staff("a", "b", "c"),
    }
    assert run("company_scorecard", "", **inputs) == [
        (EIN_A, "Ash", 2, 30, 2, day(2), 100, 3, "High"),
        (EIN_B, "Birch", 0, 0, 0, None, 0, None, None),
    ]


def test_employee_ein_conflicts_with_domain_ein(run):
    inputs = {
        "employees": [*staff("a"), *staff("b", "b", "c", "d", company_ein="200000002")]
    }
    assert run("ein_conflicts", "", **inputs) == [("shop.example", EIN_B, EIN_A, 4, 3)]
    assert run("company_families", "", **inputs) == [
        (EIN_A, EIN_A, 2, 1),
        (EIN_B, EIN_A, 2, 1),
    ]
    assert run("headcount_sources_compared", "", **inputs) == [
        (EIN_A, 2, 4, "High", 1, "High", 7)
    ]
    actual = run("domain_ein_by_majority", "", **inputs)
    assert actual == [("shop.example", EIN_B, 3, 0.75, "agrees")]
    actual = run("domain_list_differences", "", **inputs)
    assert actual == [("shop.example", EIN_A, EIN_B, 5, "different_ein")]


def test_clusters_identities_transitively_by_id_and_email(run):
    employees = [
        *staff("a", "b", person_id=1),
        *staff("B", person_id=2),
        *staff("c", "c c"),
    ]
    actual = run(
        "person_identity_clusters",
        "row_id cluster_id cluster_emails",
        employees=employees,
    )
    assert actual == [(0, 0, 2), (1, 0, 2), (2, 0, 2), (3, 3, 1), (4, 4, 0)]


def test_matches_subdomains_and_typos_to_registered_domain(run):
    domains = ["hq.shop.example", "shp.example", "sp.example", "shop.example"]
    employees = [row for domain in domains for row in staff("a", domain=domain)]
    actual = run("domain_typo_repair", "unknown_domain match_kind", employees=employees)
    assert actual == [("hq.shop.example", "subdomain"), ("shp.example", "typo")]


def test_source_data_quality_checks(run):
    employees = [{"email": "", "company_ein": ""}, {"email": ""}, {}]
    columns = "input_rows failed_rows error_count has_errors"
    assert run("validation_gate", columns, employees=employees) == [(3, 2, 3, True)]

    claims = [make_claim(0, company_ein=EIN_C, received_on=day(2))] * 2
    claims += [
        make_claim(0, company_ein="300000003"),
        make_claim(366, company_ein="pending"),
        make_claim(367),
    ]
    actual = run(
        "duplicate_row_audit", "row_id kept_row_id days_apart verbatim", claims=claims
    )
    assert actual == [(1, 0, 0, True), (2, 0, -2, False)]
    actual = run(
        "unregistered_eins", "company_ein well_formed claim_rows", claims=claims
    )
    assert actual == [(EIN_C, True, 3), ("pending", False, 1)]
    assert run("high_water_hazards", "row_id days_ahead", claims=claims) == [(4, 367)]


def test_column_profile(run):
    employees = [{"title": title} for title in ("Cook", "Cook", "cook", " ", None)]
    profile = run("source_column_profile", "", employees=employees)
    assert ("employees", "title", 5, 1, 3, 2, 1, 4) in profile and len(profile) == 17


def test_preflight_counts_rows_at_risk_from_truncated_lookup_file(run):
    # The second file is intentionally truncated.
    payloads = [
        '{"shop.example": "1", "old.example": null}',
        '{"OLD.example": "2", "x.new.example',
    ]
    files = [(index, JAN, payload) for index, payload in enumerate([*payloads, None])]
    domains = ["shop.example", "old.example", "old.example", "new.example"]
    employees = [
        row for domain in domains for row in staff("a", domain=domain, company_ein=" ")
    ]
    actual = run(
        "lookup_preflight", "", lookup_files=files, employees=[*employees, *staff("b")]
    )
    assert actual == [(0, True, 2, 1, 0), (1, False, 0, 0, 2), (2, False, 0, 0, 0)]
