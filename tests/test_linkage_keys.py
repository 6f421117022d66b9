"""Tests for record linkage match keys. Names and email addresses are synthetic."""

from covertide.plans.identity.linkage import (
    MATCH_RULES,
    build_match_keys,
    build_person_profiles,
)
from tests.support import raw, collect_sorted_rows


def test_keys_have_no_string_columns_and_singleton_blocks_get_no_name_keys(spark):
    duplicate_row = {"full_name": "Kim Larsen", "email": "kim@shop.example"}
    unique_row = {"full_name": "Ola Berg", "email": "ola@shop.example"}
    keys_df = build_match_keys(
        build_person_profiles(
            raw(spark, "employees", [duplicate_row, duplicate_row, unique_row])
        ),
        8,
    )
    assert "string" not in dict(keys_df.dtypes).values()
    name_keys_df = keys_df.filter(keys_df.rule == MATCH_RULES.index("same_name"))
    assert collect_sorted_rows(name_keys_df, "row_id") == [(0,), (1,)]
