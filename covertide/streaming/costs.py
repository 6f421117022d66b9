"""Daily claim costs and spike alerts, updated as claims arrive for any service date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covertide.functions.measures import from_cents
from covertide.plans.costs.rolling import WINDOW_DAYS, filter_reportable_claims
from covertide.plans.costs.spikes import SPIKE_THRESHOLD, find_spikes
from covertide.storage.batches import Batch, BatchStore, Table
from covertide.storage.scratch import parked
from covertide.streaming.runner import start_job

DAILY_TOTALS = Table(
    "daily_totals",
    "company_ein string, service_date date, cents bigint, claim_count bigint, "
    "last_received_on date",
    key=["company_ein", "service_date"],
    bucket_by=["company_ein"],
)
SPIKE_ALERTS = Table(
    "spike_alerts",
    "company_ein string, company_name string, window_start date, window_end date, "
    "previous_cost double, current_cost double, pct_change double",
    key=["company_ein", "window_end"],
    bucket_by=["company_ein"],
)


def _to_claim_totals(claims: DataFrame) -> DataFrame:
    """Project each reportable claim to the `DAILY_TOTALS` schema, with a claim count of 1."""
    return filter_reportable_claims(claims).select(
        *DAILY_TOTALS.key,
        "cents",
        F.lit(1).alias("claim_count"),
        F.col("received_on").alias("last_received_on"),
    )


def _add_to_totals(batch: Batch, costs: DataFrame) -> None:
    """Merge a micro-batch into the affected days of `DAILY_TOTALS`, the only aggregation state."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*DAILY_TOTALS.key).agg(
            F.sum("cents").alias("cents"),
            F.sum("claim_count").alias("claim_count"),
            F.max("last_received_on").alias("last_received_on"),
        )

    with parked(batch.spark, aggregate_totals(costs)) as new_totals_df:
        existing_df = batch.read_groups(
            DAILY_TOTALS, new_totals_df.select(*DAILY_TOTALS.key)
        )
        batch.upsert(
            DAILY_TOTALS, aggregate_totals(new_totals_df.unionByName(existing_df))
        )


def start_daily_costs(
    claims: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `DAILY_TOTALS` over all claims received so far."""
    return start_job(_to_claim_totals(claims), store, _add_to_totals, every)


def daily_costs(store: BatchStore) -> DataFrame:
    """Return the stored daily totals, with cents converted to a `daily_cost` amount."""
    totals_df = store.read(DAILY_TOTALS).withColumn("cents", from_cents("cents"))
    return totals_df.withColumnRenamed("cents", "daily_cost")


def start_spike_alerts(
    claims: DataFrame,
    store: BatchStore,
    names: DataFrame,
    window_days: int = WINDOW_DAYS,
    limit: float = SPIKE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `SPIKE_ALERTS` over all claims received so far.

    A late claim can create, update or retract its company's alerts on any later day, so alerts are
    recomputed for every company in the micro-batch, from daily totals rather than raw claims.
    """

    def process_batch(batch: Batch, costs: DataFrame) -> None:
        _add_to_totals(batch, costs)
        keys_df = batch.written(DAILY_TOTALS).select("company_ein")
        spikes_df = find_spikes(
            batch.read_groups(DAILY_TOTALS, keys_df), names, window_days, limit
        )
        batch.sync(SPIKE_ALERTS, spikes_df, keys_df)

    return start_job(_to_claim_totals(claims), store, process_batch, every)
