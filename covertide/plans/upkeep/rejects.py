"""Quarantine rejected employee rows and replay them against an updated domain lookup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide import schemas
from covertide.plans.load import cleaning
from covertide.plans.load.enrichment import Enricher
from covertide.plans.upkeep.backfill import append_new_rows
from covertide.sources.lookup import build_domain_lookup
from covertide.sources.tables import Tables
from covertide.storage.batches import BatchStore, Table
from covertide.storage.scratch import materialize, resolve_output_folder

REJECTED_EMPLOYEES = Table(
    "rejected_employees",
    schemas.to_ddl(schemas.get_raw_columns("employees")),
    key=["row_id"],
)


def load_employees(
    store: BatchStore,
    employees: DataFrame,
    lookup: DataFrame,
    enricher: Enricher = Enricher(),
) -> None:
    """Append valid rows to the clean table and quarantine the rest with their raw values."""
    batch = store.begin()
    with_raw = employees.withColumn("as_sent", F.struct(*employees.columns))
    validated = cleaning.validate_rows(cleaning.normalize_fields(with_raw), lookup)
    append_new_rows(
        batch, "employees", cleaning.get_valid_rows(validated).drop("as_sent"), enricher
    )
    batch.upsert(
        REJECTED_EMPLOYEES, validated.filter(cleaning.is_rejected()).select("as_sent.*")
    )
    batch.commit()


def replay_rejected(
    store: BatchStore, lookup: DataFrame, enricher: Enricher = Enricher()
) -> DataFrame:
    """Revalidate quarantined rows and move those that now pass to the clean table in one commit.

    Returns each quarantined row's `outcome`: released, bad_email or no_ein.
    """
    batch = store.begin()
    validated = materialize(
        cleaning.validate_rows(
            cleaning.normalize_fields(batch.read(REJECTED_EMPLOYEES)), lookup
        )
    )
    released = cleaning.get_valid_rows(validated)
    append_new_rows(batch, "employees", released, enricher)
    batch.delete(REJECTED_EMPLOYEES, released)
    batch.commit()
    outcome = F.coalesce(
        *[F.when(F.col(flag), flag) for flag in cleaning.FLAG_COLUMNS],
        F.lit("released")
    )
    return validated.select("row_id", "email", "company_ein", outcome.alias("outcome"))


def rejected_employee_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_lookup_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Load employees into `output` using an earlier lookup snapshot, then replay the rejects."""
    tables = Tables(spark, data_dir)
    store = BatchStore(spark, resolve_output_folder(spark, output, "rejects"))
    early_files = tables.lookup_files.filter(F.col("received_on") < first_lookup_before)
    load_employees(store, tables.employees, build_domain_lookup(early_files))
    return replay_rejected(store, tables.lookup)
