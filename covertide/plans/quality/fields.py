"""Field-level output of the cleaning rules, for tracing how each row is transformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions import identifiers
from covertide.functions.text import strip
from covertide.functions.times import parse_utc
from covertide.sources.tables import Tables


def compare_normalized_identifiers(employees: DataFrame) -> DataFrame:
    """Return each row's email, domain and EIN as normalized by the roster and by the load."""
    email_columns = {
        "email_norm": identifiers.normalize_email("email"),
        "email_clean": identifiers.clean_email("email"),
    }
    return employees.withColumns(email_columns).select(
        "row_id",
        "email_norm",
        identifiers.loose_email_domain("email_norm").alias("roster_domain"),
        "email_clean",
        identifiers.email_domain("email_clean").alias("company_domain"),
        identifiers.compact_ein("company_ein").alias("ein_compact"),
        identifiers.clean_ein("company_ein").alias("ein_clean"),
    )


def parse_start_dates(employees: DataFrame) -> DataFrame:
    """Parse each start date as a timestamp, with a status of parsed, missing or unreadable."""
    status = (
        F.when(F.isnotnull("start_at"), "parsed")
        .when(strip("start_date") != "", "unreadable")
        .otherwise("missing")
    )
    parsed = employees.withColumn("start_at", parse_utc("start_date"))
    return parsed.select("row_id", "start_at", status.alias("parse_status"))


def employee_field_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the normalized email, domain and EIN of every employee row."""
    return compare_normalized_identifiers(Tables(spark, data_dir).employees)


def start_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format employee start dates as UTC timestamps."""
    return parse_start_dates(Tables(spark, data_dir).employees)
