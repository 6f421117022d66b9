"""Test rows identified by source file and record number."""

from covertide.plans.load.cleaning import clean_source
from covertide.sources.csv_files import RawFiles
from covertide.sources.csv_records import build_split_index
from tests.support import EIN_A, get_physical_plan, collect_sorted_rows


def test_deduplication_keeps_first_occurrence_without_sort_aggregate(spark, tmp_path):
    for name, claim_ids in [
        ("b.csv", [2, 3, 3]),
        ("a.csv", [1] * 10 + [2]),
        ("c.csv", []),
    ]:
        records = "".join(f"{claim_id},{EIN_A}\n" for claim_id in claim_ids)
        (tmp_path / name).write_text(f"claim_id,company_ein\n{records}")
    claims_df = RawFiles({"claims": str(tmp_path)}).read_for_load(spark)["claims"]
    deduplicated_df = clean_source("claims", claims_df).rows
    positions_df = deduplicated_df.selectExpr(
        "claim_id", "substring_index(__rowid__, '/', -1)"
    )
    assert collect_sorted_rows(positions_df) == [
        (1, "a.csv:0"),
        (2, "a.csv:10"),
        (3, "b.csv:1"),
    ]
    assert "SortAggregate" not in get_physical_plan(deduplicated_df)
    assert list(build_split_index(spark, str(tmp_path)).records_per_file.values()) == [
        11,
        3,
        0,
    ]
