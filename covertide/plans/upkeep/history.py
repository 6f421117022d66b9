"""Slowly changing dimension (SCD Type 2) that tracks each person's employer, email and title."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide import schemas
from covertide.operators.joins import union_all
from covertide.operators.ranking import latest_per_key
from covertide.operators.series import cumulative_window
from covertide.plans.load.cleaning import normalize_identifiers
from covertide.plans.upkeep.arrivals import split_by_arrival_year
from covertide.sources.tables import Tables
from covertide.storage.batches import BatchStore, Table
from covertide.storage.scratch import resolve_output_folder

HISTORY = Table(
    "employee_history",
    "person_id bigint, version_no int, company_ein string, email string, title string, "
    "valid_from date, valid_to date",
    key=["person_id", "version_no"],
    bucket_by=["person_id"],
)
QUARANTINED_EMPLOYEES = Table(
    "quarantine", schemas.to_ddl(schemas.get_raw_columns("employees"))
)

TRACKED_COLUMNS = ("company_ein", "email", "title")


def find_changed_versions(open_versions: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the new versions that the incoming rows create and the open versions they close.

    Rows are deduplicated to the latest per person and day, so even a heavily skewed placeholder
    ID contributes at most one row per day to its window partition.
    """
    incoming = normalize_identifiers(employees.filter(F.isnotnull("person_id"))).select(
        "person_id",
        F.col("received_on").alias("valid_from"),
        "row_id",
        *TRACKED_COLUMNS,
    )
    latest_per_day = latest_per_key(incoming, ["person_id", "valid_from"], ["row_id"])
    window = Window.partitionBy("person_id").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    base_version = F.coalesce(
        F.max("version_no").over(cumulative_window(window)), F.lit(1)
    )
    return (
        union_all([open_versions, latest_per_day])
        .withColumn(
            "differs", ~F.equal_null(tracked_values, F.lag(tracked_values).over(window))
        )
        .filter("differs")
        .withColumns(
            {
                "version_no": base_version + F.row_number().over(window) - 1,
                "valid_to": F.lead("valid_from").over(window),
            }
        )
        .filter(F.isnotnull("row_id") | F.isnotnull("valid_to"))
        .select(*open_versions.columns)
    )


def merge_employees(store: BatchStore, employees: DataFrame) -> None:
    """Merge raw employee rows into the history table, quarantining rows without a `person_id`.

    Each load must start after the last `received_on` date of the previous one, because history
    can't be rebuilt from the stored versions alone.
    """
    batch = store.begin()
    min_date, max_date = employees.agg(
        F.min("received_on"), F.max("received_on")
    ).first()
    if min_date is None:
        return
    loaded_through = batch.state.get("loaded_through", "")
    if min_date.isoformat() <= loaded_through:
        raise ValueError(
            f"The load starts on {min_date}, but history runs to {loaded_through}."
        )
    stored = batch.read(HISTORY, among=employees.select("person_id"))
    batch.upsert(
        HISTORY, find_changed_versions(stored.filter(F.isnull("valid_to")), employees)
    )
    batch.append(QUARANTINED_EMPLOYEES, employees.filter(F.isnull("person_id")))
    batch.state["loaded_through"] = max_date.isoformat()
    batch.commit()


def employee_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 employee history in `output`, one arrival year at a time."""
    store = BatchStore(spark, resolve_output_folder(spark, output, "employee-history"))
    for load_df in split_by_arrival_year(Tables(spark, data_dir).employees).values():
        merge_employees(store, load_df)
    return store.read(HISTORY)
