"""Test streaming jobs, stopping after each input batch and resuming from the checkpoint."""

from pathlib import Path

import pytest
from covertide.plans.feeds.load import QUARANTINE, RECORD_ERRORS
from covertide.sources.companies import Companies
from covertide.sources.csv_files import write_csv
from covertide.storage.batches import Batch
from covertide.streaming import costs, coverage, load, roster
from covertide.streaming.runner import read_source_stream
from tests.support import EIN_A, day, create_df, raw, collect_sorted_rows


class LandingZone:
    """Per-source input directories that tests write to and streaming jobs read from."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def stream(self, source: str, file_format: str = "parquet"):
        (self.folder / source).mkdir(exist_ok=True)
        return read_source_stream(
            self.spark, source, str(self.folder / source), file_format
        )

    def deliver(self, start, **sources):
        for source, rows in sources.items():
            writer = raw(self.spark, source, rows).coalesce(1).write.mode("append")
            writer.parquet(str(self.folder / source))
        query = start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def names(spark):
    return create_df(spark, "company_ein string, company_name string", [(EIN_A, "Ash")])


def make_claim(service_day, amount=100.0, **fields):
    return {"service_date": day(service_day), "amount": amount, **fields}


def make_plan(start, end, **fields):
    return {"start_date": day(start), "end_date": day(end), **fields}


def test_micro_batch_replay_is_idempotent(landing, store, monkeypatch):
    def start_query():
        return costs.start_daily_costs(landing.stream("claims"), store)

    def commit_then_fail(batch, original_commit=Batch.commit):
        original_commit(batch)
        raise InterruptedError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="before the checkpoint"
    ):
        patch.setattr(Batch, "commit", commit_then_fail)
        landing.deliver(start_query, claims=[make_claim(0, 0.1)])
    landing.deliver(start_query, claims=[make_claim(0, 0.2, received_on=day(400))])
    assert collect_sorted_rows(costs.daily_costs(store)) == [
        (EIN_A, day(0), 0.3, 2, day(400))
    ]
    assert store.latest().number == 2 and store.latest().state["stream"]


def test_rejects_checkpoint_from_different_run(landing, store):
    batch = store.begin()
    batch.state.update(stream="an earlier checkpoint", micro_batch=0)
    batch.commit()
    with pytest.raises(Exception, match="UnreadableState"):
        landing.deliver(
            lambda: costs.start_daily_costs(landing.stream("claims"), store),
            claims=[make_claim(0)],
        )


def test_late_claims_update_and_retract_alerts(landing, store, names):
    def ingest_and_get_alerts(*claims):
        stream = landing.stream("claims")
        landing.deliver(
            lambda: costs.start_spike_alerts(stream, store, names), claims=claims
        )
        return collect_sorted_rows(
            store.read(costs.SPIKE_ALERTS), "window_end", "pct_change"
        )

    assert ingest_and_get_alerts(make_claim(0), make_claim(10, 900.0)) == [
        (day(10), 9.0)
    ]
    assert ingest_and_get_alerts(make_claim(5)) == [(day(10), 4.5)]
    assert ingest_and_get_alerts(make_claim(0, 400.0)) == []


def test_late_plans_split_and_close_gaps(landing, store, names):
    def ingest_and_get_gaps(*plans):
        stream = landing.stream("plans")
        landing.deliver(
            lambda: coverage.start_coverage_gaps(stream, store, names), plans=plans
        )
        return collect_sorted_rows(
            store.read(coverage.OPEN_GAPS), "gap_start", "gap_end"
        )

    assert ingest_and_get_gaps(make_plan(0, 10), make_plan(100, 110)) == [
        (day(10), day(100))
    ]
    assert ingest_and_get_gaps(make_plan(40, 50)) == [
        (day(10), day(40)),
        (day(50), day(100)),
    ]
    assert ingest_and_get_gaps(make_plan(17, 33)) == [(day(50), day(100))]


def test_pending_claims_are_marked_cleared_by_late_plans_and_removed_by_on_time_plans(
    landing, store
):
    def ingest_and_get_pending(**sources):
        streams = landing.stream("claims"), landing.stream("plans")
        landing.deliver(
            lambda: coverage.start_coverage_check(*streams, store), **sources
        )
        return dict(
            collect_sorted_rows(
                store.read(coverage.PENDING_CLAIMS), "row_id", "cleared_on"
            )
        )

    claims = [make_claim(service_day) for service_day in (5, 15, 25, 35)]
    assert ingest_and_get_pending(claims=claims, plans=[make_plan(0, 9)]) == {
        1: None,
        2: None,
        3: None,
    }
    new_plans = [
        make_plan(10, 19),
        make_plan(20, 29, received_on=day(8)),
        make_plan(25, 25, received_on=day(7)),
    ]
    assert ingest_and_get_pending(plans=new_plans) == {2: day(7), 3: None}


def test_only_severity_changes_are_logged(spark, landing, store, names):
    companies = Companies.of(spark, names, expected=[(EIN_A, 4)])

    def start_query():
        return roster.start_roster_status(landing.stream("employees"), store, companies)

    for emails in ("a", "ab", "bcd"):
        landing.deliver(start_query, employees=[{"email": email} for email in emails])
    changes_df = store.read(roster.SEVERITY_CHANGES)
    assert collect_sorted_rows(
        changes_df, "observed", "previous_severity", "severity"
    ) == [
        (1, "Unknown", "High"),
        (4, "High", "Low"),
    ]


def test_each_row_counts_in_four_sliding_windows_even_when_late(spark, landing, store):
    lookup_df = create_df(spark, "company_domain string, company_ein string", [])

    def start_query():
        return load.start_error_counts(
            {"employees": landing.stream("employees")}, store, lookup_df
        )

    landing.deliver(start_query, employees=[{"received_on": day(7)}])
    landing.deliver(
        start_query, employees=[{"received_on": day(6), "email": "", "company_ein": ""}]
    )
    assert collect_sorted_rows(load.compute_error_rates(store).drop("source")) == [
        (day(-21), 1, 1, 1, 1.0),
        *[(day(window_start), 2, 1, 1, 0.5) for window_start in (-14, -7, 0)],
        (day(7), 1, 0, 0, 0.0),
    ]
