"""Parse whole CSV feed files, using each file's own header to handle schema drift."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.csv_text import (
    parse_integer,
    parse_number,
    missing_to_null,
    split_fields,
    split_records,
)
from covertide.functions.times import parse_date
from covertide.operators.hints import with_expensive_column
from covertide.schemas import SOURCE_COLUMNS
from covertide.storage.files import read_whole_files

# The union of the columns of all three sources. Feeds must write start dates as plain dates.
FEED_COLUMNS = {
    name: dtype
    for columns in SOURCE_COLUMNS.values()
    for name, dtype in columns.items()
}
PARSERS = {"bigint": parse_integer, "double": parse_number, "date": parse_date}
RECORDS_PER_BLOCK = 5_000


def read_feed_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's files as `(file_id, feed, csv_text)`, using the file path as the id."""
    return as_feed_files(read_whole_files(spark, path), feed)


def as_feed_files(text_files: DataFrame, feed: str) -> DataFrame:
    """Project a whole-file text scan to `(file_id, feed, csv_text)`."""
    return text_files.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.lit(feed).alias("feed"),
        F.col("value").alias("csv_text"),
    )


def parse_feed_headers(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with the file's `header` names and its unparsed `body` records."""
    records = F.col("records")
    return (
        files.withColumn("records", split_records("csv_text"))
        .withColumns(
            {
                "header": split_fields(F.get(records, 0)),
                "body": F.slice(records, 2, F.greatest(F.size(records), F.lit(0))),
            }
        )
        .drop("csv_text", "records")
    )


def parse_feed_records(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Return one row per `record`, with its `record_no`, `fields`, file columns and `header`.

    A record is `well_formed` if it has as many fields as its header. A file without records yields
    one row with all record columns null. `per_file_columns` adds columns that depend only on the
    file and its header.

    Finding record boundaries requires a sequential scan, but the later steps cost far more.
    Records are therefore repartitioned in blocks so that a large file doesn't cause a straggler.
    """
    with_headers = parse_feed_headers(files).withColumns(per_file_columns)
    file_columns = [name for name in with_headers.columns if name != "body"]
    last_position = F.greatest(F.array_size("body"), F.lit(1))
    block_starts = F.sequence(F.lit(1), last_position, F.lit(RECORDS_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("body", start, RECORDS_PER_BLOCK)
    )
    num_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    record_no = F.col("block_no").cast("bigint") * RECORDS_PER_BLOCK + F.col("position")
    records = (
        with_headers.select(
            *file_columns, F.posexplode(blocks).alias("block_no", "block")
        )
        .repartition(num_partitions, "file_id", "block_no")
        .select(
            *file_columns,
            "block_no",
            F.posexplode_outer("block").alias("position", "record"),
        )
        .select(*file_columns, record_no.alias("record_no"), "record")
    )
    parsed = with_expensive_column(records, "fields", split_fields(F.col("record")))
    return parsed.withColumn(
        "well_formed", F.array_size("fields") == F.array_size("header")
    )


def get_field_by_name(name: Column | str) -> Column:
    """Return the first field whose header equals `name`; null if the column or value is missing."""
    return missing_to_null(
        F.get("fields", F.array_position("header", name).cast("int") - 1)
    )


def cast_records(
    records: DataFrame,
    *extra_columns: Column,
    parsers: Mapping[str, Callable] = PARSERS,
) -> DataFrame:
    """Cast well-formed records to the shared feed schema. Unparseable values become null."""
    values = [
        (
            parsers[dtype](get_field_by_name(name))
            if dtype in parsers
            else get_field_by_name(name)
        ).alias(name)
        for name, dtype in FEED_COLUMNS.items()
    ]
    return records.filter("well_formed").select(
        "file_id", "record_no", "feed", *values, *extra_columns
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw records whose field count doesn't match their header."""
    return records.filter(~F.col("well_formed")).select(
        "file_id",
        "record_no",
        "feed",
        F.array_size("header").alias("expected_fields"),
        F.array_size("fields").alias("found_fields"),
        "record",
    )
