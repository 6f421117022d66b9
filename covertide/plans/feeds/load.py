"""Feed file load. The standard validation rules apply only where a file has the relevant column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.operators.hints import run_concurrently
from covertide.plans.feeds.layouts import parse_records_with_cursor
from covertide.plans.load import cleaning
from covertide.plans.load.enrichment import Enricher
from covertide.sources.feeds import (
    FEED_COLUMNS,
    parse_feed_records,
    get_malformed_records,
    cast_records,
)
from covertide.sources.tables import Tables
from covertide.storage.batches import Batch, BatchStore, Table
from covertide.storage.scratch import Workspace, resolve_output_folder

CLEAN_RECORDS = Table("clean_records")
RECORD_ERRORS = Table(
    "validation_errors",
    "feed string, file_id string, record_no bigint, field string, error_reason string",
    as_csv=True,
)
QUARANTINE = Table("quarantine")

_POSITION_COLUMNS = ["file_id", "record_no"]


def has_email() -> Column:
    """Flag records whose file has an email column; email validation applies only to those."""
    return F.array_contains("header", "email").alias("has_email")


def classify_records(
    records: DataFrame,
    lookup: DataFrame | None,
    enricher: Enricher,
    workspace: Workspace,
) -> DataFrame:
    """Clean typed records and assign each an `outcome`: clean, duplicate or rejected.

    `records` must include `has_email`. Among a feed's valid records that are identical after
    cleaning, the first by file and position is marked clean and the rest are duplicates.
    """
    validated = workspace.table(
        cleaning.validate_rows(cleaning.normalize_identifiers(records), lookup)
        .withColumn("bad_email", F.col("bad_email") & F.col("has_email"))
        .drop("has_email")
    )
    first_occurrences = (
        cleaning.get_valid_rows(validated)
        .groupBy("feed", *FEED_COLUMNS)
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("first"))
        .select("first.*", F.lit("clean").alias("outcome"))
    )
    fallback_outcome = F.when(cleaning.is_rejected(), "rejected").otherwise("duplicate")
    return (
        enricher.attach(validated)
        .join(first_occurrences, _POSITION_COLUMNS, "left")
        .withColumn("outcome", F.coalesce("outcome", fallback_outcome))
    )


def write_classified_records(
    batch: Batch, classified: DataFrame, malformed: DataFrame
) -> None:
    """Write the clean records, validation errors and quarantined records to a batch."""
    clean_records = classified.filter(F.col("outcome") == "clean").drop(
        "outcome", *cleaning.FLAG_COLUMNS
    )
    run_concurrently(
        batch.spark,
        lambda: batch.append(CLEAN_RECORDS, clean_records),
        lambda: batch.append(
            RECORD_ERRORS,
            cleaning.explode_failed_rules(classified, "feed", *_POSITION_COLUMNS),
        ),
        lambda: batch.append(QUARANTINE, malformed),
    )


def load_feeds(
    store: BatchStore,
    files: DataFrame,
    lookup: DataFrame,
    enricher: Enricher = Enricher(),
) -> DataFrame:
    """Commit the clean, error and quarantine tables, and return each record with its outcome."""
    records = cast_records(
        parse_records_with_cursor(files), F.col("cursor_at"), has_email()
    )
    with Workspace(store.spark) as workspace:
        classified = workspace.result(
            classify_records(records, lookup, enricher, workspace)
        )
    batch = store.begin()
    write_classified_records(
        batch, classified, get_malformed_records(parse_feed_records(files))
    )
    batch.commit()

    reasons = F.concat_ws(
        ",", *[F.when(F.col(rule.flag), rule.reason) for rule in cleaning.RULES]
    )
    outcomes = classified.withColumn(
        "error_reasons", F.when(cleaning.is_rejected(), reasons)
    )
    return outcomes.drop(*cleaning.FLAG_COLUMNS)


def etl_drifting_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load feed files with varying headers into `output` and report each record's outcome."""
    tables = Tables(spark, data_dir)
    store = BatchStore(spark, resolve_output_folder(spark, output, "feed-load"))
    outcomes = load_feeds(
        store, tables.feed_files, tables.lookup, Enricher(tables.provider)
    )
    return outcomes.select(
        *_POSITION_COLUMNS,
        "feed",
        "email",
        "company_ein",
        "cursor_at",
        "enrich_industry",
        "error_reasons",
        "outcome",
    )
