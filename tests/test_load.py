"""Tests for cleaning, high-water marks and recovery in the incremental load."""

import re

import pytest
from covertide.plans.load import cleaning
from covertide.plans.load.cursors import choose_cursor
from covertide.plans.load.enrichment import Enricher
from covertide.sources.csv_files import write_csv
from tests.support import (
    EIN_A,
    EIN_B,
    day,
    create_df,
    raw,
    collect_sorted_rows,
)

COUNT_COLUMNS = (
    "input_rows",
    "processed_rows",
    "late_rows",
    "undated_rows",
    "valid_rows",
)


def claims(spark, *day_offsets, **fields):
    rows = [
        {
            "claim_id": claim_id,
            "service_date": None if offset is None else day(offset),
            **fields,
        }
        for claim_id, offset in enumerate(day_offsets)
    ]
    return {"claims": raw(spark, "claims", rows).coalesce(1)}


def test_every_row_is_accepted_rejected_or_deduplicated(spark):
    lookup_df = create_df(
        spark, "company_domain string, company_ein string", [("shop.example", EIN_B)]
    )
    employees = [
        {"row_id": 9, "email": " Kim@Shop.example"},
        {"row_id": 10, "company_ein": "100000001"},
        {"row_id": 11, "company_ein": " "},
        {"row_id": 12, "company_ein": None, "email": "kim@hq.shop.example"},
        {"row_id": 13, "company_ein": None, "email": "k m@shop.example"},
    ]
    cleaned = cleaning.clean_source(
        "employees", raw(spark, "employees", employees), lookup_df
    )
    assert collect_sorted_rows(cleaned.rows, "company_ein", "__rowid__") == [
        (EIN_A, "9"),
        (EIN_B, "11"),
    ]
    assert collect_sorted_rows(cleaned.errors) == [
        ("employees", "12", "company_ein", "missing_ein_infer_failed"),
        ("employees", "13", "company_ein", "missing_ein_infer_failed"),
        ("employees", "13", "email", "invalid_or_missing_email"),
    ]


def test_cleaning_steps_apply_only_to_existing_columns(spark):
    enricher = Enricher(template={"industry": "Sample"})
    cleaned_plans = cleaning.clean_source(
        "plans", raw(spark, "plans", [{}]), enricher=enricher
    )
    assert collect_sorted_rows(
        cleaned_plans.rows, "company_domain", "enrich_industry"
    ) == [(None, "Sample")]
    cleaned_other = cleaning.clean_source(
        "other", create_df(spark, "row_id bigint, note string", [(0, "x")])
    )
    assert (
        collect_sorted_rows(cleaned_other.errors, "field") == [("company_ein",)]
        and cleaned_other.rows.isEmpty()
    )


@pytest.mark.parametrize(
    ("source", "columns", "cursor"),
    [
        ("employees", ["start_date", "created_at", "updated_at"], "updated_at"),
        ("claims", ["amount", "Billed_AT", "exit_date"], "Billed_AT"),
        ("other", ["rate", "Onboard_Time", "last_updated"], "Onboard_Time"),
        ("plans", ["seen_at\n", "at"], None),
    ],
)
def test_cursor_column_selection(source, columns, cursor):
    assert choose_cursor(source, columns) == cursor
