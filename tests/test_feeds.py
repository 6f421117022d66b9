"""Compare the feed file jobs with a row-by-row reference built on Python's csv module."""

import csv
import io
import json
import re
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from covertide.plans import sql_fragments as sql
from covertide.plans.feeds import layouts, load, scan
from covertide.plans.load.cursors import choose_cursor
from covertide.schemas import SOURCE_COLUMNS
from covertide.sources.feeds import FEED_COLUMNS, read_feed_files
from covertide.storage.batches import BatchStore
from tests.support import create_df, collect_sorted_rows, run_sql

TIMESTAMP_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}/\d\d/\d\d": "%Y/%m/%d",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(Z|[+-](0\d|1[0-7]):\d\d|[+-]18:00)": "%Y-%m-%d %H:%M:%S%z",
}


def parse_timestamp(text):
    text = (text or "").strip().replace("T", " ")
    for pattern, timestamp_format in TIMESTAMP_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                timestamp = datetime.strptime(text, timestamp_format)
            except ValueError:
                return None
            return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return None


def cast_value(text, dtype):
    if text is None or dtype == "string":
        return text
    if dtype == "timestamp":
        return parse_timestamp(text)
    if dtype == "date":
        timestamp = re.fullmatch(r"\d{4}-\d\d-\d\d", text) and parse_timestamp(text)
        return timestamp.date() if timestamp else None
    pattern, converter = (
        (r"-?\d{1,18}", int) if dtype == "bigint" else (r"-?\d{1,18}(\.\d+)?", float)
    )
    return converter(text) if re.fullmatch(pattern, text, re.ASCII) else None


class File:
    """A feed file parsed with Python's csv module."""

    def __init__(self, file_id, feed, received_on, csv_text):
        self.id = file_id
        self.feed = feed
        self.received_on = received_on
        buffer = io.StringIO((csv_text or "").removeprefix("\ufeff"), newline="")
        self.header, *self.body = [
            record for record in csv.reader(buffer) if record
        ] or [[]]
        self.cursor = choose_cursor(feed, self.header)
        self.records = {
            record_no: [
                None if x in ("", "NA", "N/A", "NULL", "null", "NaN") else x
                for x in record
            ]
            for record_no, record in enumerate(self.body)
            if len(record) == len(self.header)
        }
        self.malformed = [
            record_no
            for record_no in range(len(self.body))
            if record_no not in self.records
        ]

    def text(self, record_no, column):
        return (
            self.records[record_no][self.header.index(column)]
            if column in self.header
            else None
        )

    def typed(self, record_no):
        return {
            column: cast_value(self.text(record_no, column), dtype)
            for column, dtype in FEED_COLUMNS.items()
        }


@pytest.fixture
def files(each_dir):
    rows = (
        pq.read_table(f"{each_dir}/feed_files.parquet").sort_by("file_id").to_pylist()
    )
    return [File(**row) for row in rows]


def assert_rows(result_df, expected):
    actual = collect_sorted_rows(result_df)
    assert set(actual) == set(expected) and len(actual) == len(expected)


def test_scan_and_quarantine(spark, each_dir, files, tmp_path):
    assert_rows(
        scan.csv_feed_scan(spark, each_dir, str(tmp_path)),
        [
            (file.id, n, file.feed, *file.typed(n).values())
            for file in files
            for n in file.records
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_id", "record_no"
    )
    assert_rows(quarantine_df, [(file.id, n) for file in files for n in file.malformed])


def test_cast_failures(spark, each_dir, files):
    error_codes = {"bigint": "not_integer", "double": "not_number", "date": "not_date"}
    expected = [
        (file.id, n, "*", None, "field_count") for file in files for n in file.malformed
    ]
    expected += [
        (
            file.id,
            record_no,
            column,
            file.text(record_no, column),
            error_codes[FEED_COLUMNS[column]],
        )
        for file in files
        for record_no in file.records
        for column, value in file.typed(record_no).items()
        if value is None and file.text(record_no, column) is not None
    ]
    assert_rows(scan.csv_cast_failures(spark, each_dir), expected)


def test_schema_inference(spark, each_dir, files):
    expected = []
    for file in files:
        for position, column in enumerate(file.header):
            values = [
                record[position] for record in file.records.values() if record[position]
            ]
            candidate_types = (
                ["bigint", "double", "date", "timestamp"] if values else []
            )
            matching_types = (
                dtype
                for dtype in candidate_types
                if all(cast_value(x, dtype) is not None for x in values)
            )
            null_count = len(file.records) - len(values)
            expected.append(
                (
                    file.id,
                    position,
                    column,
                    next(matching_types, "string"),
                    len(values),
                    null_count,
                )
            )
    assert_rows(layouts.csv_schema_inference(spark, each_dir), expected)


def test_cursor_column_selection(spark, each_dir, files):
    expected = []
    for file in files:
        timestamps = [
            parse_timestamp(file.text(record_no, file.cursor))
            for record_no in file.records
        ]
        new_timestamps = [
            ts for ts in timestamps if ts and ts > datetime(2024, 7, 1, tzinfo=UTC)
        ]
        new_row_count = len(new_timestamps if file.cursor else timestamps)
        expected.append(
            (
                file.id,
                file.cursor,
                len(timestamps),
                new_row_count,
                max(new_timestamps, default=None),
            )
        )
    assert_rows(layouts.cursor_column_choice(spark, each_dir), expected)


def test_header_drift(spark, each_dir, files):
    variants = defaultdict(list)
    for file in files:
        variants[file.feed, tuple(file.header)].append(file)
    expected = [
        (
            feed,
            json.dumps(header, separators=(",", ":")),
            len(variant_files),
            sum(len(file.body) for file in variant_files),
            min(file.received_on for file in variant_files),
            max(file.received_on for file in variant_files),
            ",".join(
                column
                for column in SOURCE_COLUMNS.get(feed, ())
                if column not in header
            ),
            ",".join(
                dict.fromkeys(
                    x for x in header if x not in SOURCE_COLUMNS.get(feed, ())
                )
            ),
        )
        for (feed, header), variant_files in variants.items()
        if header
    ]
    assert_rows(layouts.feed_header_drift(spark, each_dir), expected)


def test_load_handles_schema_drift(spark, each_dir, files, tmp_path):
    lookup_table = run_sql(f"FROM {sql.lookup()}", each_dir)
    ein_by_domain = dict(
        collect_sorted_rows(lookup_table, "company_domain", "company_ein")
    )
    enrichment_table = run_sql(
        f"SELECT company_domain, {sql.ENRICHMENT_COLUMNS} FROM {sql.SUCCESSFUL_RESPONSES}",
        each_dir,
    )
    industry_by_domain = dict(
        collect_sorted_rows(enrichment_table, "company_domain", "enrich_industry")
    )
    expected, seen, error_count = [], set(), 0
    for file in files:
        for record_no in file.records:
            values = file.typed(record_no)
            email = (values["email"] or "").strip().lower()
            email = (
                email
                if re.fullmatch(r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}", email)
                else None
            )
            domain = email and email.split("@")[1]
            ein = (values["company_ein"] or "").strip()
            digits = re.sub("[^0-9]", "", ein)
            ein = (
                f"{digits[:2]}-{digits[2:]}"
                if len(digits) == 9
                else ein or ein_by_domain.get(domain)
            )
            errors = ["invalid_or_missing_email"] * (
                "email" in file.header and not email
            )
            errors += ["missing_ein_infer_failed"] * (not ein)
            error_count += len(errors)
            dedup_key = (
                file.feed,
                *{**values, "email": email, "company_ein": ein}.values(),
            )
            outcome = (
                "rejected" if errors else "duplicate" if dedup_key in seen else "clean"
            )
            if not errors:
                seen.add(dedup_key)
            cursor_at = parse_timestamp(file.text(record_no, file.cursor))
            result_fields = (
                industry_by_domain.get(domain, "Unknown"),
                ",".join(errors) or None,
                outcome,
            )
            expected.append(
                (file.id, record_no, file.feed, email, ein, cursor_at, *result_fields)
            )

    assert_rows(load.etl_drifting_files(spark, each_dir, str(tmp_path)), expected)
    store = BatchStore(spark, str(tmp_path))
    assert_rows(store.read(load.CLEAN_RECORDS).select("feed", *FEED_COLUMNS), seen)
    assert len(store.read(load.RECORD_ERRORS).collect()) == error_count
    assert store.read(load.QUARANTINE).count() == sum(
        len(file.malformed) for file in files
    )


def test_loads_files_from_disk_and_strict_mode_rejects_malformed_value(
    spark, tmp_path, store
):
    # Synthetic feed files; the second intentionally contains a malformed claim_id.
    (tmp_path / "a.csv").write_text("claim_id,company_ein\n1,100000001\n")
    (tmp_path / "b.csv").write_text(
        "company_ein,claim_id\n10-0000001,1\n10-0000001,12.0\n"
    )
    valid_files_df, all_files_df = (
        read_feed_files(spark, f"{tmp_path}/{pattern}.csv", "claims")
        for pattern in "a*"
    )
    assert collect_sorted_rows(
        scan.scan_feeds(valid_files_df, strict=True), "claim_id"
    ) == [(1,)]
    with pytest.raises(
        scan.MalformedValueError, match="b.csv, record 1, field claim_id"
    ):
        scan.scan_feeds(all_files_df, strict=True)

    empty_lookup_df = create_df(spark, "company_domain string, company_ein string", [])
    results = collect_sorted_rows(
        load.load_feeds(store, all_files_df, empty_lookup_df),
        "file_id",
        "record_no",
        "outcome",
    )
    assert [outcome for *_, outcome in results] == ["clean", "duplicate", "clean"]


def test_large_file_is_numbered_in_order_and_parsed_across_partitions(spark):
    text = "claim_id\n" + "".join(f"{i}\n" for i in range(50_001))
    files_df = create_df(
        spark, "file_id bigint, feed string, csv_text string", [(1, "claims", text)]
    )
    scanned_df = scan.scan_feeds(files_df.repartition(4)).withColumn(
        "task", F.spark_partition_id()
    )
    records = collect_sorted_rows(scanned_df.select("record_no", "claim_id", "task"))
    assert [record[:2] for record in records] == [(i, i) for i in range(50_001)]
    assert len({partition_id for *_, partition_id in records}) > 1
