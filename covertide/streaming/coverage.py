"""Coverage gaps and uncovered claims, updated as late and out-of-order plans arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covertide.operators.intervals import find_gaps, merge_spans, with_covering_priority
from covertide.operators.joins import lookup_join
from covertide.plans.coverage.gaps import (
    GRACE_DAYS,
    with_company_name,
    with_gap_dates,
    get_raw_plan_spans,
)
from covertide.plans.usable_rows import LINE_KEYS, key_claims_by_line, get_plan_spans
from covertide.storage.batches import Batch, BatchStore, Table
from covertide.storage.scratch import parked
from covertide.streaming.runner import multiplex_streams, demultiplex_batch, start_job

_SPAN_COLUMNS = [*LINE_KEYS, "first_day", "last_day"]
_SPAN_SCHEMA = "company_ein string, plan_type string, first_day int, last_day int"

COVERED_SPANS = Table(
    "covered_spans", _SPAN_SCHEMA, compacted=True, bucket_by=LINE_KEYS
)
OPEN_GAPS = Table(
    "coverage_gaps",
    "company_ein string, plan_type string, gap_start date, gap_end date, gap_length_days bigint, "
    "company_name string",
    key=[*LINE_KEYS, "gap_start"],
    bucket_by=LINE_KEYS,
)
KNOWN_PLANS = Table(
    "known_plans", f"{_SPAN_SCHEMA}, known_on date", compacted=True, bucket_by=LINE_KEYS
)
PENDING_CLAIMS = Table(
    "held_claims",
    "company_ein string, plan_type string, row_id bigint, day int, held_on date, cleared_on date",
    key=[*LINE_KEYS, "row_id"],
    bucket_by=LINE_KEYS,
)


def start_coverage_gaps(
    plans: DataFrame,
    store: BatchStore,
    names: DataFrame,
    grace_days: int = GRACE_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `OPEN_GAPS` over all plans received so far.

    A late plan can open, shorten, split or close a gap, but only for its own company and plan
    type, so only those keys are recomputed.
    """

    def process_batch(batch: Batch, spans_df: DataFrame) -> None:
        batch.append(
            COVERED_SPANS, merge_spans(spans_df, LINE_KEYS).select(*_SPAN_COLUMNS)
        )
        keys_df = batch.written(COVERED_SPANS).select(*LINE_KEYS)
        gaps_df = with_gap_dates(
            find_gaps(batch.read(COVERED_SPANS, keys_df), LINE_KEYS, grace_days)
        )
        batch.sync(OPEN_GAPS, with_company_name(gaps_df, names), keys_df)

    return start_job(
        get_raw_plan_spans(plans).select(*_SPAN_COLUMNS), store, process_batch, every
    )


def start_coverage_check(
    claims: DataFrame, plans: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Track claims that had no known covering plan on their arrival date in `PENDING_CLAIMS`.

    `cleared_on` is the arrival date of the first covering plan. Results depend on arrival dates,
    not batch boundaries, so a claim held only because it was read before its plan is later removed.
    """
    stream_df = multiplex_streams(
        {
            "claims": key_claims_by_line(claims).select(
                *LINE_KEYS, "row_id", "day", F.col("received_on").alias("held_on")
            ),
            "plans": get_plan_spans(plans).select(*_SPAN_COLUMNS, "received_on"),
        }
    )
    join_keys = [*LINE_KEYS, "day"]

    def is_uncovered_on(date_column: str) -> Column:
        return F.isnull("cover") | (F.col("cover") > F.col(date_column))

    def process_batch(batch: Batch, df: DataFrame) -> None:
        with parked(batch.spark, df) as staged_df:
            inputs = demultiplex_batch(staged_df)
            first_seen = F.min("received_on").alias("known_on")
            batch.append(
                KNOWN_PLANS, inputs["plans"].groupBy(*_SPAN_COLUMNS).agg(first_seen)
            )
            updated_keys_df = batch.written(KNOWN_PLANS).select(*LINE_KEYS)
            recheck_df = batch.read(PENDING_CLAIMS, updated_keys_df).drop("cleared_on")
            candidates_df = inputs["claims"].unionByName(recheck_df)
            coverage_df = with_covering_priority(
                candidates_df.groupBy(*join_keys).agg(
                    F.min("held_on").alias("first_claimed")
                ),
                batch.read(
                    KNOWN_PLANS,
                    inputs["claims"].select(*LINE_KEYS).union(updated_keys_df),
                ),
                LINE_KEYS,
                F.col("known_on"),
                highest=False,
            )
            uncovered_df = coverage_df.filter(is_uncovered_on("first_claimed")).drop(
                "first_claimed"
            )
            pending_df = lookup_join(candidates_df, uncovered_df, join_keys, "inner")
            pending_df = pending_df.filter(
                is_uncovered_on("held_on")
            ).withColumnRenamed("cover", "cleared_on")
            batch.sync(PENDING_CLAIMS, pending_df, updated_keys_df)

    return start_job(stream_df, store, process_batch, every)
