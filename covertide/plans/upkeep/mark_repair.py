"""Repair an incremental load whose watermark was advanced too far by a future-dated row."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.times import timestamp_literal
from covertide.operators.joins import lookup_join, union_all
from covertide.plans.load import job
from covertide.plans.load.enrichment import Enricher
from covertide.plans.quality.deliveries import (
    MAX_DAYS_AHEAD,
    days_ahead,
    find_future_cursors,
)
from covertide.sources.tables import Tables
from covertide.storage.batches import BatchStore, Table
from covertide.storage.scratch import resolve_output_folder

MISDATED_ROWS = Table(
    "misdated_rows",
    "source string, row_id bigint, cursor_at timestamp, as_sent string, was_loaded boolean",
)

_ROW_KEYS = ["source", "row_id"]


def is_misdated(
    source: str, raw: DataFrame, max_days_ahead: int = MAX_DAYS_AHEAD
) -> Column:
    """Return whether a row's cursor is over `max_days_ahead` days after its arrival. Never null."""
    return F.coalesce(days_ahead(source, raw) > max_days_ahead, F.lit(False))


def repair_watermarks(
    store: BatchStore,
    processed_sources: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame],
    max_days_ahead: int = MAX_DAYS_AHEAD,
) -> dict[str, datetime]:
    """Quarantine misdated rows in a single commit and return the resulting watermarks.

    Misdated rows in `sources` are removed from the clean table and stored in `MISDATED_ROWS`, with
    their raw values as JSON. If a source in `processed_sources` contains a misdated row, its
    watermark is reset to the latest cursor among its other processed rows.
    """
    batch = store.begin()
    raw_json = F.to_json(F.struct("*")).alias("as_sent")
    misdated = union_all(
        _select_cursors(
            source, raw.filter(is_misdated(source, raw, max_days_ahead)), raw_json
        )
        for source, raw in sources.items()
    )
    new_misdated = misdated.join(batch.read(MISDATED_ROWS), _ROW_KEYS, "left_anti")
    loaded = _select_lineage(batch.read(job.CLEAN)).withColumn(
        "was_loaded", F.lit(True)
    )
    batch.append(
        MISDATED_ROWS,
        new_misdated.join(loaded, _ROW_KEYS, "left").fillna({"was_loaded": False}),
    )
    quarantined_keys = batch.written(MISDATED_ROWS).select(
        "source", F.col("row_id").cast("string")
    )
    batch.withdraw(job.CLEAN, quarantined_keys.toDF("__source__", "__rowid__"))

    for source, raw in processed_sources.items():
        is_future = is_misdated(source, raw, max_days_ahead)
        max_cursor = F.unix_micros(
            F.max(F.when(~is_future, job.Intake(source, raw).cursor_at()))
        )
        has_misdated, micros = raw.agg(F.bool_or(is_future), max_cursor).first()
        if has_misdated:
            job.set_marks(
                batch, {source: None if micros is None else job.from_micros(micros)}
            )
    batch.commit()
    return job.saved_marks(batch)


def repair_and_backfill(
    store: BatchStore,
    processed_sources: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame],
    lookup: DataFrame | None = None,
    enricher: Enricher = Enricher(),
    max_days_ahead: int = MAX_DAYS_AHEAD,
) -> DataFrame:
    """Run `repair_watermarks`, backfill the skipped rows and return the `action` taken on each row.

    A misdated row is `withdrawn` if it had been loaded and `held` otherwise. A skipped row is
    `recovered`, `rejected` or `duplicate`. `reset_mark` is the watermark its source resumed from.
    """
    watermarks = repair_watermarks(store, processed_sources, sources, max_days_ahead)
    filtered_sources = {
        x: raw.filter(~is_misdated(x, raw, max_days_ahead))
        for x, raw in sources.items()
    }
    batch = job.load_sources(store, filtered_sources, lookup, enricher)

    processed = union_all(
        _select_cursors(
            source, raw.filter(job.Intake(source, raw).is_new(watermarks.get(source)))
        )
        for source, raw in filtered_sources.items()
    )
    rejected = (
        batch.written(job.ERRORS)
        .select("source", F.col("row_id").cast("bigint"))
        .distinct()
    )
    written = {
        "recovered": _select_lineage(batch.written(job.CLEAN)),
        "rejected": rejected,
    }
    outcomes = union_all(
        df.withColumn("action", F.lit(name)) for name, df in written.items()
    )
    backfilled = lookup_join(processed, outcomes, _ROW_KEYS).fillna(
        {"action": "duplicate"}
    )
    action = F.when(F.col("was_loaded"), "withdrawn").otherwise("held").alias("action")
    quarantined = batch.read(MISDATED_ROWS).select(*_ROW_KEYS, "cursor_at", action)
    reset_watermark = F.lit(None).cast("timestamp")
    for source, watermark in watermarks.items():
        reset_watermark = F.when(
            F.col("source") == source, timestamp_literal(watermark)
        ).otherwise(reset_watermark)
    report = backfilled.unionByName(quarantined)
    return report.select(
        *_ROW_KEYS, "action", "cursor_at", reset_watermark.alias("reset_mark")
    )


def high_water_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the load into `output` until a misdated row blocks it, then repair and backfill."""
    tables = Tables(spark, data_dir)
    sources = tables.sources
    lookup = tables.lookup
    enricher = Enricher(tables.provider)
    cutoff_dates = (
        find_future_cursors(sources)
        .groupBy("source")
        .agg(F.min("received_on"))
        .collect()
    )
    processed_sources = sources | {
        x: sources[x].filter(F.col("received_on") <= day) for x, day in cutoff_dates
    }
    store = BatchStore(spark, resolve_output_folder(spark, output, "mark-repair"))
    job.load_sources(store, processed_sources, lookup, enricher)
    return repair_and_backfill(store, processed_sources, sources, lookup, enricher)


def _select_cursors(source: str, raw: DataFrame, *extra_columns: Column) -> DataFrame:
    cursor_at = job.Intake(source, raw).cursor_at().alias("cursor_at")
    return raw.select(
        F.lit(source).alias("source"), "row_id", cursor_at, *extra_columns
    )


def _select_lineage(clean: DataFrame) -> DataFrame:
    return clean.select("__source__", F.col("__rowid__").cast("bigint")).toDF(
        *_ROW_KEYS
    )
