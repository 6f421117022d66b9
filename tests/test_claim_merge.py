"""Tests for column pruning and shuffles in the claims merge."""

from covertide.plans.upkeep.current_claims import CURRENT_CLAIMS, merge_claims
from tests.support import day, raw, collect_sorted_rows, settings


def test_merge_prunes_payload_columns_and_writes_without_extra_shuffle(
    spark, store, written_plans
):
    merge_claims(store, raw(spark, "claims", [{"claim_id": 1}, {"claim_id": 2}]))
    correction = {"row_id": 7, "claim_id": 1, "amount": 5.0, "received_on": day(9)}
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        merge_claims(store, raw(spark, "claims", [correction]))
    plan_lines = "\n".join(written_plans).splitlines()
    read_schemas = [
        line.partition("ReadSchema")[2] for line in plan_lines if "ReadSchema" in line
    ]
    assert read_schemas and not any("amount" in schema for schema in read_schemas)
    assert not any("REBALANCE" in line for line in plan_lines)
    current_rows = collect_sorted_rows(
        store.read(CURRENT_CLAIMS), "claim_id", "amount", "first_received_on"
    )
    assert current_rows == [(1, 5.0, day(0)), (2, 100.0, day(0))]
