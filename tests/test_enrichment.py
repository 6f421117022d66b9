"""Tests for live and recorded enrichment providers, using stubs and synthetic responses."""

import time
from uuid import uuid4

import pytest

from covertide import schemas
from covertide.plans.load.enrichment import Enricher, enrich_employees
from covertide.plans.upkeep.answer_cache import refresh_response_cache
from covertide.sources.providers import RETRY_DELAYS, CallableProvider, RecordedProvider
from tests.support import create_df, raw, collect_sorted_rows


@pytest.fixture
def flaky(tmp_path):
    """Return a provider stub that fails the first N calls for a domain whose first digit is N.

    Each call writes its timestamp to a new file in ``tmp_path``.
    """

    def fetch_domain(domain):
        (tmp_path / f"{domain}-{uuid4().hex}").write_text(str(time.time()))
        if len(list(tmp_path.glob(f"{domain}-*"))) <= int(domain[0]):
            raise ConnectionError(domain)
        return {"industry": "Retail", "revenue": None, "headcount": 12, "other": [1]}

    return fetch_domain


def domains(spark, *names):
    return create_df(spark, "company_domain string", [(name,) for name in names])


def test_live_and_recorded_providers_stop_after_three_attempts(spark, flaky):
    payload = '{"industry": "Retail", "revenue": null, "headcount": 12}'
    responses = [
        ("0.test", 200, payload),
        ("2.test", 503, payload),
        ("2.test", 200, payload[:-1]),
    ]
    responses += [
        ("2.test", 200, payload),
        *[("3.test", None, None)] * 3,
        ("3.test", 200, payload),
    ]
    responses_df = create_df(
        spark,
        schemas.PROVIDER_RESPONSES,
        [(i, *response) for i, response in enumerate(responses)],
    )
    template = {
        "industry": "Unknown",
        "revenue": "n/a",
        "headcount": "0",
        "region": "none",
    }
    for provider in (
        CallableProvider(flaky, waits=(0, 0, 0), tasks=2),
        RecordedProvider(responses_df),
    ):
        domains_df = domains(spark, "0.test", "2.test", "3.test", None)
        assert set(
            collect_sorted_rows(Enricher(provider, template).domain_facts(domains_df))
        ) == {
            ("0.test", 1, True, "Retail", None, "12", "none"),
            ("2.test", 3, True, "Retail", None, "12", "none"),
            ("3.test", 3, False, "Unknown", "n/a", "0", "none"),
        }


def test_domain_is_fetched_once_across_rows_and_actions(spark, flaky, tmp_path):
    rows = [{"email": f"user{i}@0.test"} for i in range(40)] + [{"email": "none"}]
    enricher = Enricher(CallableProvider(flaky, tasks=2))
    enriched_df = enrich_employees(raw(spark, "employees", rows), enricher)
    assert collect_sorted_rows(enriched_df.groupBy("enrich_industry").count()) == [
        ("Retail", 40),
        ("Unknown", 1),
    ]
    assert len(enriched_df.collect()) == 41
    assert len(list(tmp_path.iterdir())) == 1


def test_retries_use_exponential_backoff(spark, flaky, tmp_path):
    CallableProvider(flaky, tasks=1).fetch(domains(spark, "2.test"))
    first, second, third = sorted(
        float(file.read_text()) for file in tmp_path.iterdir()
    )
    assert RETRY_DELAYS == (0.2, 0.4, 0.8)
    assert second - first >= 0.2 and third - second >= 0.4


def test_cache_stores_only_successful_responses(spark, flaky, store, tmp_path):
    provider = CallableProvider(flaky, waits=(0, 0, 0), tasks=1)
    runs = [
        collect_sorted_rows(
            refresh_response_cache(
                store, domains(spark, "0.test", "4.test"), provider
            ).drop("answer")
        )
        for _ in range(2)
    ]
    assert runs == [
        [("0.test", "fetched", 1), ("4.test", "fallback", 3)],
        [("0.test", "cached", 0), ("4.test", "fetched", 2)],
    ]
    assert len(list(tmp_path.glob("0.test-*"))) == 1
