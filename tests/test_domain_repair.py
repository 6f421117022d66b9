"""Tests for the domain suggestion query plan. All domains are synthetic."""

from covertide.plans.quality.domains import suggest_domains
from covertide.storage.scratch import materialize
from tests.support import EIN_A, create_df, get_physical_plan, raw


def test_registry_and_join_keys_are_not_broadcast_even_when_file_is_small(spark):
    registry = create_df(
        spark, "company_domain string, company_ein string", [("shop.example", EIN_A)]
    )
    employees = raw(
        spark, "employees", [{"email": "a@shp.example"}, {"email": "b@hr.shop.example"}]
    )
    suggestions = suggest_domains(employees, materialize(registry))
    matches = sorted(
        (row.unknown_domain, row.match_kind) for row in suggestions.collect()
    )
    assert matches == [("hr.shop.example", "subdomain"), ("shp.example", "typo")]
    assert "Broadcast" not in get_physical_plan(suggestions)
