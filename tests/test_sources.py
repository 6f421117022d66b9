"""Test CSV and JSON I/O. All file contents are synthetic, and some are intentionally malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from covertide.sources.companies import Companies
from covertide.sources.csv_files import RawFiles, read_csv, parse_text_fields, write_csv
from covertide.sources.lookup import (
    build_domain_lookup,
    read_lookup_files,
    find_unreadable_lookup_files,
)
from covertide.sources.tables import Tables
from covertide.sources.template import DEFAULT_TEMPLATE, read_template
from covertide.storage.files import read_whole_files
from tests.support import EIN_A, EIN_B, day, create_df, collect_sorted_rows, settings


@pytest.mark.parametrize("source", ["employees", "plans", "claims"])
def test_csv_round_trip_preserves_types_and_values(
    spark, awkward_dir, tmp_path, source
):
    original_df = Tables(spark, awkward_dir).raw(source)
    files = RawFiles.in_folder(str(tmp_path))
    write_csv(original_df, files.locations[source])
    reloaded_df = files.read(spark, source)
    assert reloaded_df.dtypes == original_df.dtypes
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_write_csv_writes_header_for_empty_dataframe(spark, tmp_path):
    write_csv(create_df(spark, "a int, b string", []), str(tmp_path / "out"))
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == ["a,b\n"]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("n,x,d,t\n1,1.5,2024-01-01,a\n,,,\n")
    inferred_df = read_csv(spark, str(tmp_path / "any.csv"))
    assert inferred_df.dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("d", "date"),
        ("t", "string"),
    ]
    assert collect_sorted_rows(inferred_df) == [
        (1, 1.5, day(0), "a"),
        (None, None, None, None),
    ]


def test_columns_are_resolved_by_name_and_missing_values_are_null(spark, tmp_path):
    (tmp_path / "claims_raw.csv").write_bytes(
        b"\xef\xbb\xbfamount,ref. no,service_date\r\nNA,x,2024-01-01\r\n2.5,NA,NA\r\n"
    )
    claims_df = RawFiles.in_folder(str(tmp_path), missing_values=["NA"]).read(
        spark, "claims"
    )
    assert claims_df.dtypes == [
        ("amount", "double"),
        ("ref. no", "string"),
        ("service_date", "date"),
    ]
    assert set(collect_sorted_rows(claims_df)) == {
        (None, "x", day(0)),
        (2.5, None, None),
    }


def test_parses_alternative_nan_and_infinity_spellings(spark, tmp_path):
    (tmp_path / "claims_raw.csv").write_text(
        "claim_id,amount\n1,nan\n2,NaN\n3,-inf\n4,\n"
    )
    claims_df = RawFiles.in_folder(str(tmp_path)).read(spark, "claims")
    assert [str(row.amount) for row in claims_df.collect()] == [
        "nan",
        "nan",
        "-inf",
        "None",
    ]


def test_rejects_mismatched_headers_within_source(spark, tmp_path):
    (tmp_path / "a.csv").write_text("company_ein,plan_type\nx,y\n")
    (tmp_path / "b.csv").write_text("plan_type,company_ein\ny,x\n")
    with pytest.raises(Exception, match="header"):
        RawFiles({"plans": str(tmp_path)}).read(spark, "plans").collect()


def test_quoted_empty_values_are_null_except_in_string_columns(spark, tmp_path):
    (tmp_path / "claims_raw.csv").write_text(
        '"claim_id","company_ein","service_date","amount"\n'
        '"","","",""\n"3.0","x","2024-01-01","1e2"\n'
    )
    claims_df = RawFiles.in_folder(str(tmp_path)).read(spark, "claims")
    assert collect_sorted_rows(claims_df) == [
        (3, "x", day(0), 100.0),
        (None, "", None, None),
    ]


def test_rows_are_numbered_by_position_within_their_file(spark, tmp_path):
    for name, claim_ids in [("a.csv", range(900)), ("b.csv", range(900, 1000))]:
        (tmp_path / name).write_text(
            "claim_id,amount\n" + "".join(f"{n},1.0\n" for n in claim_ids)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        claims_df = RawFiles({"claims": str(tmp_path)}).read_for_load(spark)["claims"]
        filtered_df = claims_df.filter("claim_id % 7 = 3")
        positions_df = filtered_df.selectExpr(
            "claim_id", "right(row_id.file, 5)", "row_id.record_no"
        )
        assert collect_sorted_rows(positions_df) == [
            (n, "ab"[n // 900] + ".csv", n % 900) for n in range(3, 1000, 7)
        ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, ending):
    rng = random.Random(1)
    tokens = ["a", ",", '"', "\n", "\r\n", "\n\n", "é", "7,x\n", "person_id,notes\n"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(300)]
    notes[100] = "a note longer than several splits\n" * 100
    records = [f'{i},"{note.replace('"', '""')}"' for i, note in enumerate(notes)]
    notes[7], records[7] = 'a 5" pipe', f'7,a 5" pipe{ending}'
    text = ending.join(["person_id,notes", *records])
    (tmp_path / "employees_raw.csv").write_bytes(text.encode())
    files = RawFiles.in_folder(str(tmp_path), ["employees"])
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_splits_conf):
        employees_df = files.read(spark, "employees")
        assert employees_df.select(F.spark_partition_id()).distinct().count() > 8
        assert collect_sorted_rows(employees_df) == list(enumerate(notes))
        numbered_df = files.read_for_load(spark)["employees"].select(
            "row_id.record_no", "notes"
        )
        assert collect_sorted_rows(numbered_df) == list(enumerate(notes))


def test_comma_split_matches_csv_parser(spark):
    rng, tokens = random.Random(1), [*",,,,", *"a é\t\r\\#'\"\0", "NA", "\ufeff"]
    records = {"".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(5000)}
    record = F.col("record")
    header = ["first", "se.cond", "third"]
    split_fields = parse_text_fields(record, F.split(record, ","), header)
    parsed_fields = parse_text_fields(record, F.array().cast("array<string>"), header)
    df = create_df(spark, "record string", [(text,) for text in records])
    assert df.filter(~split_fields.eqNullSafe(parsed_fields)).collect() == []


def test_oversized_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "large.json").write_text("{}" + " " * 100)
    with pytest.raises(ValueError, match="large.json has 102 bytes"):
        read_whole_files(spark, str(tmp_path), max_bytes=100)


def test_lookup_keeps_last_entry_per_domain_and_reports_malformed_files(
    spark, tmp_path
):
    file_contents = [
        '{"A.example": "1", " a.example": 100000001, "b.example": "2", "c.example": "3"}',
        '{"B.EXAMPLE": null}',
        '{"c.example": "cut off',
        "[]",
    ]
    for i, text in enumerate(file_contents):
        (tmp_path / f"{i}.json").write_text(text)
    files = read_lookup_files(spark, str(tmp_path))
    lookup = dict(
        collect_sorted_rows(build_domain_lookup(files), "company_domain", "company_ein")
    )
    assert lookup == {"a.example": EIN_A, "b.example": None, "c.example": "3"}
    errors = [
        (path[-6:], error)
        for path, error in collect_sorted_rows(find_unreadable_lookup_files(files))
    ]
    assert errors == [("2.json", "broken_object"), ("3.json", "not_an_object")]


def test_read_template_uses_sample_response_or_falls_back_to_default(spark, tmp_path):
    file = tmp_path / "template.json"
    file.write_text(
        '{"sample_response": {"region": "none", "headcount": 0, "listed": false}}'
    )
    assert read_template(spark, str(file)) == {
        "region": "none",
        "headcount": "0",
        "listed": None,
    }
    file.write_text('{"endpoint": "/facts"}')
    assert read_template(spark, str(file)) == DEFAULT_TEMPLATE


def test_missing_company_name_is_derived_from_first_domain(spark, tmp_path):
    config = {
        "domains": {"b.example": EIN_A, "a.co.test": EIN_A},
        "expected": {EIN_B: 4},
    }
    (tmp_path / "companies.json").write_text(json.dumps(config))
    companies = Companies.from_json(spark, str(tmp_path / "companies.json"))
    assert collect_sorted_rows(companies.names) == [(EIN_A, "a.co")]
    assert collect_sorted_rows(companies.expected) == [(EIN_B, 4)]
