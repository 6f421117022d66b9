"""Test the state and quarantined rows that table maintenance jobs store with their results."""

import pytest
from covertide.plans.upkeep import current_claims, history
from tests.support import EIN_A, day, raw, collect_sorted_rows


def test_merge_claims_is_order_independent_and_idempotent(spark, store):
    initial_rows = [
        {"claim_id": 1},
        {"claim_id": None},
        {"claim_id": 2, "company_ein": " "},
    ]
    correction_rows = [
        {"row_id": 7, "claim_id": 1, "amount": None, "received_on": day(9)}
    ]
    for rows in (correction_rows, initial_rows):
        current_claims.merge_claims(store, raw(spark, "claims", rows))
    expected = [(1, 7, EIN_A, None, None, "Medical", day(9), day(0))]
    assert collect_sorted_rows(store.read(current_claims.CURRENT_CLAIMS)) == expected

    current_claims.merge_claims(
        store, raw(spark, "claims", initial_rows + correction_rows)
    )
    writes_df = store.latest().read_batches(current_claims.CURRENT_CLAIMS)
    assert collect_sorted_rows(writes_df, "batch_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        store.read(current_claims.QUARANTINED_CLAIMS), "row_id"
    ) == [(1,), (2,)]


def test_scd2_history_closes_versions_across_loads_and_rejects_out_of_order_loads(
    spark, store
):
    def load_employees(*updates):
        rows = [
            {"person_id": person_id, "title": title, "received_on": day(received_day)}
            for person_id, title, received_day in updates
        ]
        history.merge_employees(store, raw(spark, "employees", rows))

    load_employees((1, "Chef", 0), (1, "Cook", 0), (None, "Cook", 0))
    load_employees((1, "Cook", 1), (1, None, 2), (1, "Cook", 3))
    with pytest.raises(ValueError, match="history runs to"):
        load_employees((1, "Chef", 3))
    versions = collect_sorted_rows(
        store.read(history.HISTORY), "version_no", "title", "valid_from", "valid_to"
    )
    assert sorted(versions) == [
        (1, "Cook", day(0), day(2)),
        (2, None, day(2), day(3)),
        (3, "Cook", day(3), None),
    ]
    assert store.read(history.QUARANTINED_EMPLOYEES).count() == 1
