"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from covertide.plans.costs import benchmarks, development, rolling, spikes
from covertide.plans.costs import expected_sql as costs_sql
from covertide.plans.coverage import carriers, employees, exposure, gaps, periods
from covertide.plans.coverage import expected_sql as coverage_sql
from covertide.plans.identity import expected_sql as identity_sql
from covertide.plans.identity import families, people
from covertide.plans.load import cleaning, enrichment
from covertide.plans.load import expected_sql as load_sql
from covertide.plans.models import amounts, trends
from covertide.plans.models import expected_sql as models_sql
from covertide.plans.quality import deliveries, domains, employers, fields, preflight
from covertide.plans.quality import expected_sql as quality_sql
from covertide.plans.reports import expected_sql as reports_sql
from covertide.plans.reports import scorecard, suite
from covertide.plans.roster import expected_sql as roster_sql
from covertide.plans.roster import reconciliation
from covertide.plans.upkeep import (
    answer_cache,
    backfill,
    current_claims,
    history,
    mark_repair,
    rejects,
)
from covertide.plans.upkeep import expected_sql as upkeep_sql
from covertide.sources.tables import Tables
from tests.support import assert_same_rows, assert_scalable_plan, run_sql

REFERENCE_SQL = {
    benchmarks.cost_per_employee_month: costs_sql.MONTHLY_COST_PER_EMPLOYEE,
    benchmarks.industry_cost_rollup: costs_sql.COST_BY_INDUSTRY,
    development.claim_lag_triangle: costs_sql.LAG_TRIANGLE,
    development.unreported_claim_cost: costs_sql.OUTSTANDING_COSTS,
    rolling.daily_claim_cost: costs_sql.DAILY_COSTS,
    rolling.rolling_claim_cost: costs_sql.TRAILING_COSTS,
    spikes.cost_spikes_prior_period: costs_sql.SPIKES_AGAINST_PRIOR_PERIOD,
    spikes.spike_episodes: costs_sql.SPIKE_EPISODES,
    spikes.spike_top_claims: costs_sql.LARGEST_CLAIMS_OF_SPIKES,
    spikes.cleaning_effect_on_spikes: costs_sql.SPIKES_BEFORE_AND_AFTER_CLEANING,
    carriers.carrier_switches: coverage_sql.CARRIER_FLOWS,
    carriers.carrier_monthly_cost: coverage_sql.COST_BY_CARRIER,
    carriers.cost_around_carrier_switch: coverage_sql.COST_AROUND_SWITCHES,
    employees.uncovered_employee_days: coverage_sql.EXPOSED_EMPLOYEE_DAYS,
    exposure.claims_outside_coverage: coverage_sql.UNCOVERED_CLAIMS,
    exposure.gap_claim_exposure: coverage_sql.GAP_COSTS,
    gaps.plan_sequence: coverage_sql.PLAN_SEQUENCE,
    gaps.coverage_gaps_merged: coverage_sql.TRUE_GAPS,
    periods.coverage_periods: coverage_sql.CONTINUOUS_PERIODS,
    periods.plan_overlaps: coverage_sql.DOUBLE_COVERAGE,
    periods.covered_companies_by_day: coverage_sql.DAILY_COVERED_COMPANIES,
    periods.expiring_coverage: coverage_sql.EXPIRING_PERIODS,
    families.company_families: identity_sql.COMPANY_FAMILIES,
    people.person_identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    cleaning.clean_employees: load_sql.CLEAN_EMPLOYEES,
    cleaning.clean_plans: load_sql.CLEAN_PLANS,
    cleaning.clean_claims: load_sql.CLEAN_CLAIMS,
    cleaning.validation_error_log: load_sql.ERROR_LOG,
    enrichment.enrich_with_retry: load_sql.DOMAIN_ENRICHMENT,
    amounts.claim_amount_outliers: models_sql.UNUSUALLY_LARGE_CLAIMS,
    trends.company_cost_trend: models_sql.COST_TRENDS,
    deliveries.validation_gate: quality_sql.DELIVERY_QUALITY,
    deliveries.duplicate_row_audit: quality_sql.DROPPED_DUPLICATES,
    deliveries.source_column_profile: quality_sql.COLUMN_PROFILES,
    deliveries.high_water_hazards: quality_sql.FUTURE_CURSORS,
    domains.domain_lookup_load: quality_sql.DOMAIN_LOOKUP,
    domains.company_name_from_domain: quality_sql.NAMES_FROM_DOMAINS,
    domains.domain_typo_repair: quality_sql.DOMAIN_SUGGESTIONS,
    domains.domain_ein_by_majority: quality_sql.MAJORITY_EINS,
    domains.domain_list_differences: quality_sql.DOMAIN_LIST_DIFFERENCES,
    employers.ein_conflicts: quality_sql.EIN_CONFLICTS,
    employers.unregistered_eins: quality_sql.UNKNOWN_EMPLOYERS,
    fields.employee_field_cleaning: quality_sql.IDENTIFIER_FORMS,
    fields.start_date_parsing: quality_sql.PARSED_START_DATES,
    preflight.lookup_preflight: quality_sql.LOOKUP_FILE_IMPACT,
    scorecard.company_scorecard: reports_sql.SCORECARD,
    reconciliation.headcount_sources_compared: roster_sql.HEADCOUNTS_BY_SOURCE,
    answer_cache.enrichment_cache_refresh: upkeep_sql.CACHE_RUNS,
    backfill.late_claim_backfill: upkeep_sql.RECOVERED_CLAIMS,
    current_claims.claim_upsert: upkeep_sql.CURRENT_CLAIMS,
    current_claims.double_billing_suspects: upkeep_sql.DUPLICATE_BILLINGS,
    history.employee_history: upkeep_sql.EMPLOYEE_VERSIONS,
    mark_repair.high_water_repair: upkeep_sql.WATERMARK_REPAIRS,
    rejects.rejected_employee_replay: upkeep_sql.REPLAYED_REJECTS,
}
REFERENCE_REPORT_SQL = {
    "sql_gaps": reports_sql.GAP_REPORT,
    "sql_spikes": reports_sql.SPIKE_REPORT,
    "sql_roster": reports_sql.ROSTER_REPORT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, each_dir, query, written_plans):
    result = query(spark, each_dir)
    assert_scalable_plan(result, written_plans)
    assert_same_rows(result, run_sql(REFERENCE_SQL[query], each_dir))


@pytest.mark.parametrize("name", REFERENCE_REPORT_SQL)
def test_report_matches_reference_sql(spark, each_dir, name, written_plans):
    tables = Tables(spark, each_dir)
    report = suite.REPORTS[name]
    result = report.build(tables.raw(report.source), tables.companies)
    assert_scalable_plan(result, written_plans)
    assert_same_rows(result, run_sql(REFERENCE_REPORT_SQL[name], each_dir))
