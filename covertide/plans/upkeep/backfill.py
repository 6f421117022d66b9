"""Backfill late-arriving or undated rows that the incremental load skipped."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.times import utc_date
from covertide.operators.joins import lookup_join
from covertide.plans.load import cleaning
from covertide.plans.load.enrichment import Enricher
from covertide.plans.load.job import CLEAN, ERRORS, Intake, load_sources, saved_marks
from covertide.sources.tables import Tables
from covertide.storage.batches import Batch, BatchStore
from covertide.storage.scratch import resolve_output_folder, parked


def append_new_rows(
    batch: Batch, source: str, valid_df: DataFrame, enricher: Enricher
) -> None:
    """Append valid rows to the clean table, skipping duplicates of existing rows."""
    if batch.has(CLEAN):
        dedup_columns = cleaning.get_dedup_columns(valid_df)
        existing_df = (
            batch.read(CLEAN)
            .filter(F.col("__source__") == source)
            .select(*dedup_columns)
        )
        valid_df = lookup_join(
            valid_df, existing_df, dedup_columns, "left_anti", nulls_equal=True
        )
    batch.append(CLEAN, cleaning.to_clean_layout(source, valid_df, enricher))


def backfill(
    store: BatchStore,
    source: str,
    raw_df: DataFrame,
    lookup: DataFrame | None = None,
    enricher: Enricher = Enricher(),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Commit a source's skipped rows as a new batch and return the appended clean rows.

    Every processed row has either a matching clean row or an error record, so skipped rows can be
    identified from the outputs and the backfill is idempotent. The watermark is not advanced, and
    rows after it are left for the next incremental run.
    """
    batch = store.begin()
    intake = Intake(source, raw_df, time_formats)
    candidates_df = raw_df.filter(~intake.is_new(saved_marks(batch).get(source)))
    with parked(store.spark, intake.checked(candidates_df, lookup)) as validated_df:
        errors = cleaning.build_error_log(source, validated_df)
        batch.append(
            ERRORS, errors.join(batch.read(ERRORS), ["source", "row_id"], "left_anti")
        )
        append_new_rows(batch, source, cleaning.get_valid_rows(validated_df), enricher)
    batch.commit()
    return batch.written(CLEAN)


def late_claim_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: tuple[date, ...] = (date(2024, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Load claims into `output` as of each run date and today, then backfill the skipped rows."""
    claims = Tables(spark, data_dir).claims
    store = BatchStore(spark, resolve_output_folder(spark, output, "backfill"))
    for snapshot in [claims.filter(F.col("received_on") < day) for day in run_dates] + [
        claims
    ]:
        load_sources(store, {"claims": snapshot})
    return backfill(store, "claims", claims).select(
        F.col("__rowid__").cast("bigint").alias("row_id"),
        "claim_id",
        "company_ein",
        utc_date("service_date").alias("service_date"),
        "amount",
        "claim_type",
        F.when(F.isnull("service_date"), "undated").otherwise("late").alias("reason"),
    )
