"""Data quality checks on the three sources: validation failures, duplicates and column profiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.text import strip
from covertide.functions.times import days_between, utc_date
from covertide.operators.joins import lookup_join, union_all
from covertide.plans.load import cleaning
from covertide.plans.load.job import Intake
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

MAX_DAYS_AHEAD = 366


def compute_rule_flags(
    sources: Mapping[str, DataFrame], lookup: DataFrame
) -> DataFrame:
    """Return `source`, `received_on` and one flag per validation rule for every source row."""
    return union_all(
        cleaning.validate_rows(cleaning.normalize_identifiers(raw), lookup).select(
            F.lit(source).alias("source"), "received_on", *cleaning.FLAG_COLUMNS
        )
        for source, raw in sources.items()
    )


def summarize_delivery_quality(
    sources: Mapping[str, DataFrame], lookup: DataFrame
) -> DataFrame:
    """Count input rows, failed rows and errors per source and received date, and flag any errors."""
    error_count = sum(F.count_if(flag) for flag in cleaning.FLAG_COLUMNS)
    return (
        compute_rule_flags(sources, lookup)
        .groupBy("source", "received_on")
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(cleaning.is_rejected()).alias("failed_rows"),
            error_count.alias("error_count"),
            (error_count > 0).alias("has_errors"),
        )
    )


def find_dropped_duplicates(
    raw: DataFrame, lookup: DataFrame | None = None
) -> DataFrame:
    """Map each valid row that the load drops as a duplicate to the row it keeps.

    `verbatim` is false if the two rows are equal only after cleaning.
    """
    dedup_columns = cleaning.get_dedup_columns(raw)
    valid = cleaning.valid_rows(
        raw.withColumn("as_sent", F.struct(*dedup_columns)), lookup
    )
    duplicate_groups = (
        valid.groupBy(*dedup_columns)
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    audit_columns = ["row_id", "kept_row_id", "received_on", "as_sent"]
    duplicates = lookup_join(
        valid, duplicate_groups, dedup_columns, "inner", nulls_equal=True
    )
    duplicates = materialize(duplicates.select(*audit_columns))
    is_kept = F.col("row_id") == F.col("kept_row_id")
    kept_rows = duplicates.filter(is_kept).select(
        "kept_row_id", F.struct(*audit_columns).alias("kept")
    )
    return lookup_join(
        duplicates.filter(~is_kept), kept_rows, ["kept_row_id"], "inner"
    ).select(
        "row_id",
        "kept_row_id",
        days_between("kept.received_on", "received_on").alias("days_apart"),
        F.equal_null("as_sent", "kept.as_sent").alias("verbatim"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute exact missing-value, cardinality, skew and length metrics per data column in one scan.

    Rows are pre-aggregated by value, so skewed values add no extra cost.
    """
    dtypes = {
        name: dtype
        for name, dtype in raw.dtypes
        if name in cleaning.get_dedup_columns(raw)
    }
    columns = list(dtypes)
    # With one grouping set per column, grouping() is 0 only for the column being counted.
    column_name = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns])
    value_counts = raw.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("column_name"), F.count("*").alias("rows")
    )
    has_value = F.coalesce(
        *[F.when(F.isnotnull(name), True) for name in columns], F.lit(False)
    )
    string_columns = [name for name in columns if dtypes[name] == "string"]
    string_value = F.coalesce(*string_columns, F.lit(None).cast("string"))
    metrics = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(~has_value, F.col("rows"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, F.col("rows"))).alias("top_count"),
        F.sum(F.when(strip(string_value) == "", F.col("rows"))).alias("blank_count"),
        F.max(F.length(string_value)).cast("bigint").alias("max_length"),
    )
    all_columns = raw.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    return (
        all_columns.join(metrics, "column_name", "left")
        .fillna(
            0, ["row_count", "null_count", "distinct_count", "top_count", "blank_count"]
        )
        .withColumn(
            "blank_count",
            F.when(F.col("column_name").isin(string_columns), F.col("blank_count")),
        )
    )


def find_future_cursors(
    sources: Mapping[str, DataFrame], max_days_ahead: int = MAX_DAYS_AHEAD
) -> DataFrame:
    """Return rows whose cursor is more than `max_days_ahead` days after their received date.

    A single such row advances its source's high-water mark, causing the load to skip later rows.
    """

    def select_cursors(source: str, raw: DataFrame) -> DataFrame:
        cursor_at = Intake(source, raw).cursor_at().alias("cursor_at")
        return raw.select("row_id", "received_on", cursor_at, days_ahead(source, raw))

    cursors = _union_by_source(
        {source: select_cursors(source, raw) for source, raw in sources.items()}
    )
    return cursors.filter(F.col("days_ahead") > max_days_ahead)


def days_ahead(source: str, raw: DataFrame) -> Column:
    """Return the number of days from a row's received date to its cursor."""
    cursor_date = utc_date(Intake(source, raw).cursor_at())
    return days_between("received_on", cursor_date).alias("days_ahead")


def _union_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any validation rule failed for each source's daily deliveries."""
    tables = Tables(spark, data_dir)
    return summarize_delivery_quality(tables.sources, tables.lookup)


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every row that the load drops as a duplicate to the row that was kept."""
    tables = Tables(spark, data_dir)
    lookup = tables.lookup
    return _union_by_source(
        {
            name: find_dropped_duplicates(raw, lookup)
            for name, raw in tables.sources.items()
        }
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw sources."""
    sources = Tables(spark, data_dir).sources
    return _union_by_source(
        {name: profile_columns(raw) for name, raw in sources.items()}
    )


def high_water_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misdated rows that would push a high-water mark far ahead and stall the load."""
    return find_future_cursors(Tables(spark, data_dir).sources)
