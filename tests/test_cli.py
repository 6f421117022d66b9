"""CLI tests using small synthetic files without ingestion metadata columns."""

import json

import pytest

from covertide.cli import main
from covertide.streaming.feeds import record_outcomes
from tests.support import EIN_A, EIN_B, day, raw, collect_sorted_rows


@pytest.fixture
def inputs(tmp_path):
    files = {
        "employees_raw.csv": (
            "person_id,full_name,title,email,company_ein,start_date,notes\n"
            f'1,Kim,Cook,kim@ash.example,{EIN_B},2024-01-05,"two\nlines"\n'
            "2,Lee,,lee@ash.example,,2024-01-06,\n"
            "3,Sam,,sam@elsewhere.example,,2024-01-07,\n"
        ),
        "plans_raw.csv": (
            "company_ein,plan_type,carrier_name,start_date,end_date\n"
            f"{EIN_A},Dental,Birch,2024-03-01,2024-12-31\n"
            f"{EIN_A},Dental,Alder,2024-01-01,2024-01-31\n"
        ),
        "claims_raw.csv": (
            "claim_id,company_ein,service_date,amount,claim_type\n"
            f"0,{EIN_A},2024-02-02,9.5,Dental\n"
        ),
        "lookup.json": json.dumps({"ash.example": EIN_A}),
        "template.json": json.dumps({"sample_response": {"industry": "Sample"}}),
        "companies.json": json.dumps(
            {"domains": {"ash.example": EIN_A}, "expected": {EIN_A: 4}}
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return tmp_path


def test_reports(spark, inputs, capsys):
    command = f"reports --input {inputs} --companies {inputs}/companies.json --output {inputs}/out"
    assert main(command.split(), spark) == 0
    outputs = {
        file.parent.name: file.read_text().split()
        for file in inputs.glob("out/*/*.csv")
    }
    assert outputs == {
        "sql_gaps": [
            "company_name,gap_start,gap_end,gap_length_days,previous_carrier,next_carrier",
            "ash,2024-01-31,2024-03-01,30,Alder,",
        ],
        "sql_spikes": [
            "company_name,window_start,window_end,prev_90d_cost,current_90d_cost,pct_change"
        ],
        "sql_roster": [
            "company_name,expected,observed,pct_diff,severity",
            "ash,4,2,-0.5,High",
        ],
    }

    (inputs / "plans_raw.csv").write_text("another,layout\n")
    assert main(command.split(), spark) == 1
    assert "sql_gaps failed" in capsys.readouterr().err


def test_stream(spark, small_dir, tmp_path, store):
    plan_rows = [
        {"start_date": day(start), "end_date": day(start + 5)} for start in (0, 50)
    ]
    raw(spark, "plans", plan_rows).write.parquet(f"{tmp_path}/plans")
    for command in (
        f"stream coverage_gaps --landing {tmp_path} --tables {small_dir} --output {store.root}",
        f"read coverage_gaps --store {store.root} --output {tmp_path}/out",
    ):
        assert main(command.split(), spark) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "gap_length_days"
    ) == [(45,)]


def test_stream_ingests_raw_csv_files_with_schema_drift(
    spark, small_dir, tmp_path, store
):
    command = f"stream sender_files --landing {tmp_path} --tables {small_dir} --output {store.root}"
    csv_batches = [
        f"claim_id,company_ein,service_date,amount,claim_type\n1,{EIN_A},2024-02-02,9.5,Dental\n",
        f"service_date,claim_id,company_ein\n2024-02-03,2,{EIN_A}\n2024-02-01,3,{EIN_A}\n",
    ]
    (tmp_path / "claims").mkdir()
    for i, text in enumerate(csv_batches):
        (tmp_path / "claims" / f"{i}.csv").write_text(text)
        assert main([*command.split(), "--sources", "claims"], spark) == 0
    outcomes = collect_sorted_rows(
        record_outcomes(store), "batch_id", "record_no", "outcome", "claim_id"
    )
    assert outcomes == [(1, 0, "clean", 1), (2, 0, "clean", 2), (2, 1, "late", None)]


def test_marks_sets_high_watermark(spark, store, capsys):
    assert (
        main(["marks", "--store", store.root, "--set", "claims", "2024-07-01"], spark)
        == 0
    )
    assert capsys.readouterr().out == "claims 2024-07-01T00:00:00+00:00\n"


def test_query_and_list(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "daily_claim_cost" in capsys.readouterr().out
    command = f"query clean_plans --tables {small_dir} --output {tmp_path}/out --store {tmp_path}"
    assert main(command.split(), spark) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
    (error_log,) = tmp_path.glob("validation_errors/*.csv")
    assert error_log.read_text().startswith("source,row_id,field,error_reason")
