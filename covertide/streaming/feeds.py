"""Incremental streaming ingestion of sender CSV files with varying headers."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covertide.functions.csv_text import parse_whole_number
from covertide.functions.times import timestamp_literal
from covertide.plans.feeds.layouts import parse_records_with_cursor
from covertide.plans.feeds.load import (
    CLEAN_RECORDS,
    has_email,
    classify_records,
    write_classified_records,
)
from covertide.plans.load.enrichment import Enricher
from covertide.plans.load.job import from_micros, saved_marks, set_marks
from covertide.sources.feeds import PARSERS, get_malformed_records, cast_records
from covertide.storage.batches import Batch, BatchStore, Table
from covertide.storage.scratch import Workspace
from covertide.streaming.runner import start_job

RECORD_OUTCOMES = Table("record_outcomes")

_LENIENT_PARSERS = PARSERS | {"bigint": parse_whole_number}


def start_sender_load(
    sender_files: DataFrame,
    store: BatchStore,
    lookup: DataFrame | None = None,
    enricher: Enricher = Enricher(),
    time_formats: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Apply `load_new_records` to each micro-batch of `(file_id, feed, csv_text)` rows."""

    def process_batch(batch: Batch, files_df: DataFrame) -> None:
        load_new_records(batch, files_df, lookup, enricher, time_formats)

    return start_job(sender_files, store, process_batch, every)


def load_new_records(
    batch: Batch,
    files_df: DataFrame,
    lookup: DataFrame | None = None,
    enricher: Enricher = Enricher(),
    time_formats: Sequence[str] = (),
) -> None:
    """Load records newer than each feed's high-water mark and log every record's outcome.

    Short records are padded with nulls, and unparseable values become null. `RECORD_OUTCOMES`
    labels each record as clean, a duplicate within the batch, rejected, late, undated, or
    quarantined for having too many fields. Rejected records also advance the high-water mark.
    """
    high_water_marks = saved_marks(batch)
    is_well_formed = F.array_size("fields") <= F.array_size("header")
    df = parse_records_with_cursor(files_df, time_formats).filter(
        F.isnotnull("record_no")
    )
    cursor_at = F.when(is_well_formed, F.col("cursor_at"))
    df = df.withColumns({"well_formed": is_well_formed, "cursor_at": cursor_at})
    with Workspace(batch.spark) as workspace:
        df = workspace.table(
            df.withColumn("outcome", _get_skip_reason(high_water_marks))
        )
        new_df = df.filter(F.isnull("outcome"))
        typed_df = cast_records(
            new_df, F.col("cursor_at"), has_email(), parsers=_LENIENT_PARSERS
        )
        classified_df = workspace.table(
            classify_records(typed_df, lookup, enricher, workspace)
        )
        write_classified_records(batch, classified_df, get_malformed_records(df))

        columns = ["file_id", "record_no", "feed", "cursor_at", "outcome"]
        skipped_df = df.filter(F.isnotnull("outcome"))
        batch.append(
            RECORD_OUTCOMES,
            classified_df.select(*columns).union(skipped_df.select(*columns)),
        )
        max_cursors = (
            new_df.groupBy("feed")
            .agg(F.unix_micros(F.max("cursor_at")))
            .dropna()
            .collect()
        )
    set_marks(batch, {feed: from_micros(micros) for feed, micros in max_cursors})


def record_outcomes(store: BatchStore) -> DataFrame:
    """Return each record's `batch_id` and `outcome`, with the loaded values for clean records."""
    snapshot = store.latest()
    clean_df = snapshot.read(CLEAN_RECORDS).drop("feed", "cursor_at")
    return snapshot.read_batches(RECORD_OUTCOMES).join(
        clean_df, ["file_id", "record_no"], "left"
    )


def _get_skip_reason(high_water_marks: Mapping[str, datetime]) -> Column:
    reason = F.when(~F.col("well_formed"), "quarantined")
    for feed, cutoff in high_water_marks.items():
        has_cutoff = (F.col("feed") == feed) & F.isnotnull("date_col")
        reason = reason.when(has_cutoff & F.isnull("cursor_at"), "undated")
        reason = reason.when(
            has_cutoff & (F.col("cursor_at") <= timestamp_literal(cutoff)), "late"
        )
    return reason
