"""Feed file profiling: headers, inferred column types and cursor columns."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.csv_text import parse_integer, parse_number, missing_to_null
from covertide.functions.text import lookup_names
from covertide.functions.times import parse_date, parse_utc
from covertide.plans.load.cursors import choose_cursor_from_header
from covertide.schemas import SOURCE_COLUMNS
from covertide.sources.feeds import (
    parse_feed_headers,
    parse_feed_records,
    get_field_by_name,
)
from covertide.sources.tables import Tables

# One bit flag per candidate type, narrowest type first.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}


def _compatible_type_mask(value: Column) -> Column:
    bits = _TYPE_BITS
    return (
        F.when(parse_integer(value).isNotNull(), bits["bigint"] | bits["double"])
        .when(parse_number(value).isNotNull(), bits["double"])
        .when(parse_date(value).isNotNull(), bits["date"] | bits["timestamp"])
        .when(parse_utc(value).isNotNull(), bits["timestamp"])
        .when(value.isNotNull(), 0)
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with every non-missing value, per file and column."""
    values = (
        parse_feed_records(files)
        .select(
            "file_id",
            "well_formed",
            "fields",
            F.posexplode_outer("header").alias("column_no", "column_name"),
        )
        .filter(F.isnotnull("column_no"))
        .withColumn(
            "value",
            F.when(F.col("well_formed"), missing_to_null(F.get("fields", "column_no"))),
        )
    )
    column_stats = values.groupBy("file_id", "column_no", "column_name").agg(
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
        F.count("value").alias("filled_count"),
        F.count_if(F.col("well_formed") & F.isnull("value")).alias("missing_count"),
    )
    candidate_types = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return column_stats.withColumn(
        "fits", F.coalesce(*candidate_types, F.lit("string"))
    ).withColumnRenamed("fits", "inferred_type")


def parse_records_with_cursor(
    files: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse records, adding the file's cursor column as `date_col` and its value as `cursor_at`."""
    records = parse_feed_records(
        files, date_col=choose_cursor_from_header(F.col("feed"), F.col("header"))
    )
    return records.withColumn(
        "cursor_at", parse_utc(get_field_by_name(F.col("date_col")), time_formats)
    )


def summarize_new_records(files: DataFrame, watermark: datetime) -> DataFrame:
    """Return each file's cursor column, count of records after `watermark`, and new watermark."""
    is_new = F.col("well_formed") & (
        F.isnull("date_col") | (F.col("cursor_at") > F.lit(watermark))
    )
    return (
        parse_records_with_cursor(files)
        .groupBy("file_id", "date_col")
        .agg(
            F.count_if("well_formed").alias("input_rows"),
            F.count_if(is_new).alias("new_rows"),
            F.max(F.when(is_new, F.col("cursor_at"))).alias("new_high_water"),
        )
    )


def summarize_header_variants(files: DataFrame) -> DataFrame:
    """Summarize each feed's headers: date range, volume, and drift from the declared schema."""
    declared_columns = lookup_names(F.col("feed"), SOURCE_COLUMNS)
    return (
        parse_feed_headers(files)
        .groupBy("feed", "header")
        .agg(
            F.count("header").alias("files"),
            F.sum(F.array_size("body")).alias("records"),
            F.min("received_on").alias("first_received_on"),
            F.max("received_on").alias("last_received_on"),
        )
        .filter(F.col("files") > 0)
        .withColumns(
            {
                "header": F.to_json("header"),
                "missing_columns": F.array_join(
                    F.array_except(declared_columns, "header"), ","
                ),
                "added_columns": F.array_join(
                    F.array_except("header", declared_columns), ","
                ),
            }
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each feed file, to read unknown schemas and detect drift."""
    return infer_column_types(Tables(spark, data_dir).feed_files)


def cursor_column_choice(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Choose each file's cursor column from its header and count the records after `watermark`."""
    return summarize_new_records(Tables(spark, data_dir).feed_files, watermark)


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers that each feed has used and the columns that they drop or add."""
    return summarize_header_variants(Tables(spark, data_dir).feed_files)
