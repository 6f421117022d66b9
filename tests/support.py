"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from covertide import schemas

# EINs, names and addresses in all tests are synthetic.
EIN_A = "10-0000001"
EIN_B = "20-0000002"
EIN_C = "30-0000003"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_DEFAULTS = {
    "employees": {"email": "kim@shop.example", "company_ein": EIN_A},
    "plans": {"company_ein": EIN_A, "plan_type": "Medical", "carrier_name": "Alder"},
    "claims": {"company_ein": EIN_A, "claim_type": "Medical", "amount": 100.0},
}


def day(offset: int) -> date:
    """Return the date `offset` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def utc_midnight(offset: int) -> datetime:
    """Return the start of `day(offset)` in UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts using a Spark DDL schema."""
    columns = [column.replace("`", "").split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def build_raw_rows(source: str, rows: list[dict]) -> list[dict]:
    """Fill in partial rows with sequential row IDs and valid defaults for the source."""
    return [
        {"row_id": row_id, "received_on": day(0), **_DEFAULTS[source], **row}
        for row_id, row in enumerate(rows)
    ]


def raw(spark: SparkSession, source: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the source's raw schema from partial rows."""
    return create_df(
        spark,
        schemas.to_ddl(schemas.get_raw_columns(source)),
        build_raw_rows(source, rows),
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        rounded_floats = [
            float(f"{value:.6e}") for value in row if isinstance(value, float)
        ]
        return [value is None for value in row], exact_values, rounded_floats

    values = [
        map(normalize_timestamp, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final plan if the DataFrame has been collected)."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame, upstream_plans: Iterable[str] = ()) -> None:
    """Fail on Cartesian products, nested loop joins, Python UDFs or single-partition shuffles."""
    forbidden = (
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Exchange SinglePartition"
    )
    assert not re.findall(forbidden, "".join([*upstream_plans, get_physical_plan(df)]))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
