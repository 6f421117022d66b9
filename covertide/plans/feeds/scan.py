"""Read feed files into the common schema and report values that fail to cast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.sources.feeds import (
    FEED_COLUMNS,
    PARSERS,
    parse_feed_records,
    get_field_by_name,
    get_malformed_records,
    cast_records,
)
from covertide.sources.tables import Tables
from covertide.storage.scratch import resolve_output_folder

_CAST_ERROR_REASONS = {
    "bigint": "not_integer",
    "double": "not_number",
    "date": "not_date",
}


class MalformedValueError(ValueError):
    """Raised when a strict scan finds a record or value that violates the declared schema."""


def find_cast_failures(files: DataFrame) -> DataFrame:
    """Return one row per failed cast; a record with the wrong field count appears once, as `*`."""

    def build_failure(field, raw_value, reason):
        return F.struct(
            F.lit(field).alias("field"),
            raw_value.cast("string").alias("raw_value"),
            F.lit(reason).alias("problem"),
        )

    field_failures = []
    for name, data_type in FEED_COLUMNS.items():
        if data_type in PARSERS:
            text = get_field_by_name(name)
            cast_failed = text.isNotNull() & PARSERS[data_type](text).isNull()
            field_failures.append(
                F.when(
                    cast_failed,
                    build_failure(name, text, _CAST_ERROR_REASONS[data_type]),
                )
            )
    failures = F.when(F.col("well_formed"), F.array(*field_failures)).when(
        ~F.col("well_formed"), F.array(build_failure("*", F.lit(None), "field_count"))
    )
    records = parse_feed_records(files)
    return records.select("file_id", "record_no", F.inline(failures)).filter(
        F.isnotnull("problem")
    )


def require_no_cast_failures(files: DataFrame) -> None:
    """Raise `MalformedValueError` if `find_cast_failures` returns any rows."""
    if (failure := find_cast_failures(files).first()) is not None:
        raise MalformedValueError(
            f"File {failure.file_id}, record {failure.record_no}, field {failure.field}: {failure.problem}"
        )


def scan_feeds(
    files: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Return all well-formed records in the common schema, each with its file and position.

    Records with the wrong field count are written to `quarantine_path` as Parquet, and values that
    fail to cast become null. With `strict`, either raises `MalformedValueError` instead.
    """
    if strict:
        require_no_cast_failures(files)
    records = parse_feed_records(files)
    if quarantine_path is not None:
        get_malformed_records(records).write.parquet(quarantine_path)
    return cast_records(records)


def csv_feed_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all feed files into one schema; malformed records are quarantined under `output`."""
    quarantine_path = f"{resolve_output_folder(spark, output, 'feed-scan')}/quarantine"
    return scan_feeds(Tables(spark, data_dir).feed_files, quarantine_path)


def csv_cast_failures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List every record and value that would make a strictly typed report fail."""
    files = Tables(spark, data_dir).feed_files
    if strict:
        require_no_cast_failures(files)
    return find_cast_failures(files)
