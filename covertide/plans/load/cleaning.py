"""Cleaning and validation of a single source. Each step runs only if its column exists.

Every input row has exactly one outcome: kept, rejected, or dropped as a duplicate of a kept row.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covertide.functions.identifiers import clean_ein, clean_email, email_domain
from covertide.functions.measures import finite_or_null
from covertide.functions.times import to_utc_instant, utc_date
from covertide.operators.joins import lookup_join, union_all
from covertide.plans.load.cursors import CURSOR_HINTS
from covertide.plans.load.enrichment import Enricher
from covertide.schemas import ARRIVAL_COLUMNS
from covertide.sources.csv_files import read_csv, typed, write_csv
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize, resolve_output_folder


class ValidationRule(NamedTuple):
    """A rule's failure flag column, and the field and reason reported in the error log."""

    flag: str
    field: str
    reason: str


RULES = (
    ValidationRule("bad_email", "email", "invalid_or_missing_email"),
    ValidationRule("no_ein", "company_ein", "missing_ein_infer_failed"),
)
FLAG_COLUMNS = tuple(rule.flag for rule in RULES)
ERROR_LOG_SCHEMA = "source string, row_id string, field string, error_reason string"

TIMESTAMP_COLUMNS = {name for hints in CURSOR_HINTS.values() for name in hints} - {
    "end_date"
}
_RECORD_BITS = 40


class CleaningResult(NamedTuple):
    """A source's clean rows and the validation error log for its rejected rows."""

    rows: DataFrame
    errors: DataFrame


def normalize_identifiers(df: DataFrame) -> DataFrame:
    """Normalize `email` and `company_ein`, and derive `company_domain`.

    The result always includes the `company_ein` and `company_domain` columns.
    """
    null_string = F.lit(None).cast("string")
    df = df.withColumn(
        "company_ein",
        clean_ein("company_ein") if "company_ein" in df.columns else null_string,
    )
    if "email" not in df.columns:
        return df.withColumn("company_domain", null_string)
    df = df.withColumn("email", clean_email("email"))
    return df.withColumn("company_domain", email_domain("email"))


def normalize_fields(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Normalize identifiers, timestamps (to UTC, null if unparseable) and amounts."""
    dtypes = dict(df.dtypes)
    fields = {
        x: to_utc_instant(x, dtypes[x], time_formats)
        for x in dtypes
        if x in TIMESTAMP_COLUMNS
    }
    if dtypes.get("end_date", "date") != "date":
        fields["end_date"] = utc_date(
            to_utc_instant("end_date", dtypes["end_date"], time_formats)
        )
    if "amount" in dtypes:
        amount = F.col("amount")
        amount = (
            typed(amount, "double")
            if dtypes["amount"] == "string"
            else amount.cast("double")
        )
        fields["amount"] = finite_or_null(amount)
    return normalize_identifiers(df.withColumns(fields))


def resolve_ein(
    df: DataFrame, domains: DataFrame, prefer: Literal["stated", "domain"]
) -> DataFrame:
    """Coalesce the stated `company_ein` with the EIN from an exact `company_domain` match.

    `prefer` selects which one takes precedence.
    """
    domain_eins = domains.select(
        "company_domain", F.col("company_ein").alias("domain_ein")
    )
    precedence = {
        "stated": ("company_ein", "domain_ein"),
        "domain": ("domain_ein", "company_ein"),
    }
    return (
        lookup_join(df, domain_eins, ["company_domain"])
        .withColumn("company_ein", F.coalesce(*precedence[prefer]))
        .drop("domain_ein")
    )


def validate_rows(normalized: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Infer missing EINs from the lookup, then add one flag column per rule."""
    has_email = "email" in normalized.columns
    if has_email and lookup is not None:
        normalized = resolve_ein(normalized, lookup, prefer="stated")
    return normalized.withColumns(
        {
            "bad_email": F.isnull("email") if has_email else F.lit(False),
            "no_ein": F.isnull("company_ein"),
        }
    )


def is_rejected() -> Column:
    """Return a predicate that is true when a validated row failed any rule."""
    return F.greatest(*FLAG_COLUMNS)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed every rule, without the flag columns."""
    return validated.filter(~is_rejected()).drop(*FLAG_COLUMNS)


def explode_failed_rules(validated: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Return one row per rule failure, with `id_columns`, `field` and `error_reason`."""
    rule_results = [
        F.struct(
            F.col(rule.flag).alias("failed"),
            F.lit(rule.field).alias("field"),
            F.lit(rule.reason).alias("error_reason"),
        )
        for rule in RULES
    ]
    failures = validated.filter(is_rejected()).select(
        *id_columns, F.inline(F.array(*rule_results))
    )
    return failures.filter("failed").drop("failed")


def format_row_id(df: DataFrame, row_id: Column) -> Column:
    """Format a `row_id` of `df` as a string; a file position struct becomes `<file>:<position>`."""
    id_type = df.schema["row_id"].dataType
    if isinstance(id_type, StructType):
        return F.concat_ws(":", *[row_id[name] for name in id_type.names])
    return row_id.cast("string")


def build_error_log(source: str, validated: DataFrame) -> DataFrame:
    """Build the error log for one source, with one entry per row and failed rule."""
    row_id = format_row_id(validated, F.col("row_id")).alias("row_id")
    return explode_failed_rules(validated, F.lit(source).alias("source"), row_id)


def get_dedup_columns(df: DataFrame) -> list[str]:
    """Return the columns that form the deduplication key for normalized rows."""
    return [
        name for name in df.columns if name not in (*ARRIVAL_COLUMNS, "company_domain")
    ]


def to_clean_layout(
    source: str, valid: DataFrame, enricher: Enricher, domains: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, keeping the minimum `row_id`, then add lineage and enrichment columns.

    See `Enricher.attach` for `domains`.
    """
    columns = [F.col(f"`{name}`") for name in get_dedup_columns(valid)]
    deduped = _deduplicate_rows(valid, [*columns, F.col("company_domain")])
    row_id = format_row_id(valid, F.col("row_id")).alias("__rowid__")
    cleaned = deduped.select(
        *columns, F.lit(source).alias("__source__"), row_id, "company_domain"
    )
    if "email" not in valid.columns:
        return Enricher(template=enricher.template).attach(cleaned)
    return enricher.attach(cleaned, valid if domains is None else domains)


def _deduplicate_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return each distinct combination of `keys` with its minimum `row_id`.

    File positions are packed into a bigint, because taking the minimum of a struct would make Spark
    sort every row along with its path. Collecting the paths is safe, since Spark's own file listing
    already holds them all.
    """
    id_type = df.schema["row_id"].dataType
    min_row_id = F.min("row_id").alias("row_id")
    if not isinstance(id_type, StructType) or id_type.names != ["file", "record_no"]:
        return df.groupBy(*keys).agg(min_row_id)
    paths = sorted(path for (path,) in df.select("row_id.file").distinct().collect())
    paths = F.lit(paths).cast("array<string>")
    files = df.sparkSession.range(1).select(
        F.posexplode(paths).alias("_file_no", "_path")
    )
    indexed = df.join(F.broadcast(files), F.col("row_id.file") == F.col("_path"))
    packed = F.shiftleft(F.col("_file_no").cast("bigint"), _RECORD_BITS) + F.col(
        "row_id.record_no"
    )
    unpacked = F.struct(
        F.get(paths, F.shiftright("row_id", _RECORD_BITS).cast("int")).alias("file"),
        F.col("row_id").bitwiseAND((1 << _RECORD_BITS) - 1).alias("record_no"),
    )
    deduped = indexed.withColumn("row_id", packed).groupBy(*keys).agg(min_row_id)
    return deduped.withColumn("row_id", unpacked)


def clean_source(
    source: str,
    raw: DataFrame,
    lookup: DataFrame | None = None,
    enricher: Enricher = Enricher(),
) -> CleaningResult:
    """Clean, resolve, validate, deduplicate and enrich rows that have a `row_id`.

    The source is read and validated once, then materialized to a scratch table for both outputs.
    """
    return clean_validated_rows(
        source, materialize(validate_rows(normalize_fields(raw), lookup)), enricher
    )


def clean_validated_rows(
    source: str, validated: DataFrame, enricher: Enricher
) -> CleaningResult:
    """Run the steps of `clean_source` that follow `validate_rows`."""
    cleaned = to_clean_layout(
        source, get_valid_rows(validated), enricher, domains=validated
    )
    return CleaningResult(cleaned, build_error_log(source, validated))


def valid_rows(raw: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Return the normalized rows that pass validation, without deduplication or enrichment."""
    return get_valid_rows(validate_rows(normalize_fields(raw), lookup))


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Return valid, deduplicated claims, without lineage and with `service_date` as a date."""
    valid = valid_rows(claims).withColumn("service_date", utc_date("service_date"))
    return valid.select(*get_dedup_columns(valid)).distinct()


def build_combined_error_log(
    sources: Mapping[str, DataFrame], lookup: DataFrame
) -> DataFrame:
    """Validate each source and union the error logs."""
    return union_all(
        build_error_log(name, validate_rows(normalize_fields(raw), lookup))
        for name, raw in sources.items()
    )


def _write_cleaning_result(result: CleaningResult, output: str | None) -> DataFrame:
    folder = resolve_output_folder(result.rows.sparkSession, output, "cleaning")
    write_csv(result.errors, f"{folder}/validation_errors")
    return result.rows


def clean_employees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, resolve and enrich employees, writing validation errors under `output`."""
    tables = Tables(spark, data_dir)
    enricher = Enricher(tables.provider)
    return _write_cleaning_result(
        clean_source("employees", tables.employees, tables.lookup, enricher), output
    )


def clean_plans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid, deduplicated plans, writing validation errors under `output`."""
    return _write_cleaning_result(
        clean_source("plans", Tables(spark, data_dir).plans), output
    )


def clean_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid, deduplicated claims, writing validation errors under `output`."""
    return _write_cleaning_result(
        clean_source("claims", Tables(spark, data_dir).claims), output
    )


def validation_error_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the error log for all three sources as CSV under `output`, and return it."""
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output, 'validation')}/validation_errors"
    write_csv(build_combined_error_log(tables.sources, tables.lookup), path)
    return read_csv(spark, path, ERROR_LOG_SCHEMA)
