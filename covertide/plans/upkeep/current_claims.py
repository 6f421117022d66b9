"""Maintain the latest version of each claim and detect suspected duplicate billing."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covertide import schemas
from covertide.functions.identifiers import clean_ein
from covertide.functions.measures import finite_or_null, from_cents
from covertide.functions.text import is_blank
from covertide.operators.hints import run_concurrently
from covertide.operators.joins import union_all
from covertide.operators.neighbours import with_adjacent_rows
from covertide.operators.ranking import latest_per_key
from covertide.plans.upkeep.arrivals import split_by_arrival_year
from covertide.plans.usable_rows import filter_costed_claims
from covertide.sources.tables import Tables
from covertide.storage.batches import BatchStore, Table
from covertide.storage.scratch import resolve_output_folder, parked

CURRENT_CLAIMS = Table(
    "current_claims",
    "claim_id bigint, row_id bigint, company_ein string, service_date date, amount double, "
    "claim_type string, received_on date, first_received_on date",
    key=["claim_id"],
    bucket_by=["claim_id"],
)
QUARANTINED_CLAIMS = Table(
    "quarantine", schemas.to_ddl(schemas.get_raw_columns("claims")), key=["row_id"]
)

_VERSION_ORDER_COLUMNS = ["received_on", "row_id"]
_CONTENT_COLUMNS = ["company_ein", "service_date", "amount", "claim_type"]


def _is_usable() -> Column:
    return F.isnotnull("claim_id") & ~is_blank("company_ein")


def _clean_claim_versions(claims: DataFrame) -> DataFrame:
    cleaned = {
        "company_ein": clean_ein("company_ein"),
        "amount": finite_or_null(F.col("amount")),
    }
    return claims.filter(_is_usable()).withColumns(cleaned)


def get_latest_versions(claims: DataFrame) -> DataFrame:
    """Return the last received row per `claim_id`, cleaned, breaking ties by highest `row_id`."""
    return latest_per_key(
        _clean_claim_versions(claims), ["claim_id"], _VERSION_ORDER_COLUMNS
    )


def merge_claims(store: BatchStore, claims: DataFrame) -> None:
    """Upsert raw claims into the current claims table, writing only new or changed claims.

    A later version fully replaces an earlier one regardless of which load contained it, so the
    merge is idempotent and order-independent. Rows without a claim ID or an EIN are quarantined.
    """
    batch = store.begin()
    incoming = _clean_claim_versions(claims).withColumn(
        "first_received_on", F.col("received_on")
    )
    # Prune the stored content columns, which aren't needed to pick the latest version.
    stored = batch.read(
        CURRENT_CLAIMS, among=claims.select("claim_id"), without=_CONTENT_COLUMNS
    )
    merged = latest_per_key(
        union_all([incoming, stored.withColumn("is_stored", F.lit(True))]),
        ["claim_id"],
        [*_VERSION_ORDER_COLUMNS, "is_stored"],
        F.min("first_received_on").alias("earliest"),
    )
    is_backdated = F.col("is_stored") & (F.col("earliest") < F.col("first_received_on"))

    def upsert(df: DataFrame) -> None:
        df = df.withColumn("first_received_on", F.col("earliest"))
        batch.upsert(
            CURRENT_CLAIMS, df.select(StructType.fromDDL(CURRENT_CLAIMS.schema).names)
        )

    def write_changes() -> None:
        observation = Observation()
        observed_df = merged.observe(
            observation, F.count_if(is_backdated).alias("backdated")
        )
        upsert(observed_df.filter(F.isnull("is_stored")))
        if observation.get["backdated"]:
            dates = merged.filter(is_backdated).select("claim_id", "earliest")
            with parked(store.spark, dates) as dates:
                upsert(
                    batch.read(CURRENT_CLAIMS, dates.select("claim_id")).join(
                        dates, "claim_id"
                    )
                )

    run_concurrently(
        store.spark,
        write_changes,
        lambda: batch.upsert(QUARANTINED_CLAIMS, claims.filter(~_is_usable())),
    )
    batch.commit()


def find_duplicate_billings(claims: DataFrame, within_days: int = 3) -> DataFrame:
    """Find claims that follow another of the same company, type and amount within `within_days`."""
    keys = ["company_ein", "claim_type", "cents"]
    order_by = ["service_date", "claim_id"]
    billed = filter_costed_claims(claims).filter(
        F.isnotnull("claim_type") & (F.col("cents") > 0)
    )
    return (
        with_adjacent_rows(
            billed.select(*keys, *order_by), keys, order_by, carry=order_by
        )
        .select(
            "claim_id",
            F.col("previous.claim_id").alias("earlier_claim_id"),
            "company_ein",
            "service_date",
            from_cents("cents").alias("amount"),
            F.datediff("service_date", "previous.service_date").alias("days_apart"),
        )
        .filter(F.col("days_apart") <= within_days)
    )


def claim_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the current claims table in `output`, one arrival year at a time.

    The oldest year is merged again at the end to simulate a redelivery, which is a no-op.
    """
    store = BatchStore(spark, resolve_output_folder(spark, output, "current-claims"))
    yearly_loads = list(split_by_arrival_year(Tables(spark, data_dir).claims).values())
    for load_df in yearly_loads + yearly_loads[:1]:
        merge_claims(store, load_df)
    return store.read(CURRENT_CLAIMS)


def double_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims that duplicate another claim's company, type and amount within three days."""
    return find_duplicate_billings(get_latest_versions(Tables(spark, data_dir).claims))
