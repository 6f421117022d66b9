"""Streaming jobs that clean and validate incoming rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covertide import schemas
from covertide.functions.times import utc_date
from covertide.operators.joins import lookup_join
from covertide.plans.load import cleaning
from covertide.plans.load.enrichment import Enricher
from covertide.plans.load.job import ERRORS, Intake, write_batch
from covertide.plans.quality.deliveries import compute_rule_flags
from covertide.storage.batches import Batch, BatchStore, Table
from covertide.storage.scratch import parked
from covertide.streaming.runner import multiplex_streams, demultiplex_batch, start_job

CLEAN_CLAIMS = Table(
    "clean_claims",
    schemas.to_ddl(schemas.SOURCE_COLUMNS["claims"]),
    compacted=True,
    bucket_by=["service_date"],
)
ERROR_COUNTS = Table(
    "error_counts",
    "source string, window_start date, input_rows bigint, email_errors bigint, "
    "ein_errors bigint, failed_rows bigint",
    key=["source", "window_start"],
)


def start_load(
    sources: Mapping[str, DataFrame],
    store: BatchStore,
    lookup: DataFrame | None = None,
    enricher: Enricher = Enricher(),
    apply_marks: bool = True,
    time_formats: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Run the incremental load on each micro-batch, using the same tables and high-water marks.

    The checkpoint already prevents files from being read twice. Disable `apply_marks` to rely on
    the checkpoint alone and keep late and undated rows.
    """

    def process_batch(batch: Batch, df: DataFrame) -> None:
        intakes = [
            Intake(source, source_df, time_formats)
            for source, source_df in demultiplex_batch(df).items()
        ]
        write_batch(batch, intakes, lookup, enricher, apply_marks)

    return start_job(multiplex_streams(sources), store, process_batch, every)


def start_clean_claims(
    claims: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Append cleaned claims, deduplicated across batches with no lateness limit; log rejects."""
    columns = list(schemas.SOURCE_COLUMNS["claims"])
    validated_df = cleaning.validate_rows(cleaning.normalize_fields(claims))
    validated_df = validated_df.withColumn("service_date", utc_date("service_date"))

    def process_batch(batch: Batch, df: DataFrame) -> None:
        with parked(batch.spark, df) as staged_df:
            valid_df = cleaning.get_valid_rows(staged_df).select(*columns)
            existing_df = batch.read(CLEAN_CLAIMS, valid_df.select("service_date"))
            new_df = lookup_join(
                valid_df.distinct(), existing_df, columns, "left_anti", nulls_equal=True
            )
            batch.append(CLEAN_CLAIMS, new_df)
            batch.append(ERRORS, cleaning.build_error_log("claims", staged_df))

    return start_job(
        validated_df.select(*columns, "row_id", *cleaning.FLAG_COLUMNS),
        store,
        process_batch,
        every,
    )


def start_error_counts(
    sources: Mapping[str, DataFrame],
    store: BatchStore,
    lookup: DataFrame,
    weeks: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Count rows and rule failures per source in sliding arrival windows starting each Monday."""
    key_columns = list(ERROR_COUNTS.key)
    week_start = F.trunc("received_on", "week")
    window_starts = F.array(*[F.date_sub("monday", 7 * week) for week in range(weeks)])
    aggregations = {
        "input_rows": F.count("*"),
        "email_errors": F.count_if("bad_email"),
        "ein_errors": F.count_if("no_ein"),
        "failed_rows": F.count_if(cleaning.is_rejected()),
    }
    input_columns = ("email", "company_ein", "received_on")
    projected_sources = {
        source: df.select(*[name for name in input_columns if name in df.columns])
        for source, df in sources.items()
    }

    def process_batch(batch: Batch, df: DataFrame) -> None:
        with parked(batch.spark, df) as staged_df:
            new_counts_df = (
                compute_rule_flags(demultiplex_batch(staged_df), lookup)
                .groupBy("source", week_start.alias("monday"))
                .agg(*[expr.alias(name) for name, expr in aggregations.items()])
                .select(
                    "source",
                    F.explode(window_starts).alias("window_start"),
                    *aggregations
                )
            )
            totals_df = (
                new_counts_df.unionByName(batch.read(ERROR_COUNTS))
                .groupBy(*key_columns)
                .agg(*[F.sum(name).alias(name) for name in aggregations])
            )
            batch.upsert(ERROR_COUNTS, totals_df)

    return start_job(multiplex_streams(projected_sources), store, process_batch, every)


def compute_error_rates(store: BatchStore) -> DataFrame:
    """Return the counts from `start_error_counts` with the fraction of rows failing any rule."""
    counts_df = store.read(ERROR_COUNTS)
    failure_rate = F.col("failed_rows") / F.col("input_rows")
    return counts_df.withColumn("failure_rate", failure_rate).drop("failed_rows")
