"""Observed headcounts, updated as employee rows arrive, and a log of severity changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covertide.functions.measures import SeverityLimits
from covertide.plans.roster.reconciliation import grade_headcounts, get_roster_members
from covertide.sources.companies import Companies
from covertide.storage.batches import Batch, BatchStore, Table
from covertide.storage.scratch import parked
from covertide.streaming.runner import start_job

MEMBERS = Table(
    "members",
    "company_ein string, email string, received_on date",
    compacted=True,
    bucket_by=["company_ein"],
)
ROSTER_STATUS = Table(
    "roster_status",
    "company_ein string, as_of date, expected int, observed bigint, previous_severity string, "
    "severity string",
    key=["company_ein"],
    bucket_by=["company_ein"],
)
SEVERITY_CHANGES = Table("severity_changes", ROSTER_STATUS.schema)


def start_roster_status(
    employees: DataFrame,
    store: BatchStore,
    companies: Companies,
    limits: SeverityLimits = SeverityLimits(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each company's headcount and severity in `ROSTER_STATUS` and log `SEVERITY_CHANGES`.

    Emails are deduplicated per company across all batches, and the initial severity is `Unknown`.
    `as_of` is the latest first-seen date among the counted emails.
    """
    member_keys = ["company_ein", "email"]

    def process_batch(batch: Batch, df: DataFrame) -> None:
        members = get_roster_members(df, companies.domains).groupBy(*member_keys)
        with parked(
            batch.spark, members.agg(F.min("received_on").alias("received_on"))
        ) as members:
            existing_df = batch.read(MEMBERS, members.select("company_ein"))
            batch.append(MEMBERS, members.join(existing_df, member_keys, "left_anti"))

        new_df = batch.written(MEMBERS)
        headcounts_df = (
            new_df.groupBy("company_ein")
            .agg(F.count("*").alias("joined"), F.max("received_on").alias("latest"))
            .join(
                batch.read(ROSTER_STATUS, new_df.select("company_ein")),
                "company_ein",
                "left",
            )
            .select(
                "company_ein",
                F.greatest("as_of", "latest").alias("as_of"),
                (F.coalesce("observed", F.lit(0)) + F.col("joined")).alias("observed"),
                F.coalesce("severity", F.lit("Unknown")).alias("previous_severity"),
            )
        )
        status_df = grade_headcounts(headcounts_df, companies, limits).filter(
            F.col("observed") > 0
        )
        batch.upsert(ROSTER_STATUS, status_df.drop("company_name", "pct_diff"))
        has_changed = F.col("severity") != F.col("previous_severity")
        batch.append(SEVERITY_CHANGES, batch.written(ROSTER_STATUS).filter(has_changed))

    return start_job(
        employees.select(*member_keys, "received_on"), store, process_batch, every
    )
