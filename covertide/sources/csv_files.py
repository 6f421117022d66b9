"""Read and write source and report CSV files with a header and RFC 4180 quoting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covertide import schemas
from covertide.functions.csv_text import split_fields
from covertide.functions.text import empty_to_null, matches
from covertide.functions.times import parse_date
from covertide.operators.hints import run_concurrently, with_expensive_column
from covertide.sources.csv_records import build_split_index

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
    # A blank field is always null. Using a Unicode noncharacter keeps `""` as an empty string.
    "nullValue": "\ufdd0",
}
# In rows prepared for the load, holds the raw text of a corrupt record and is otherwise null.
CORRUPT_RECORD_COLUMN = "_unreadable"

_NUMBER_PATTERN = (
    r"(?i)[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|inf|infinity)"
)
_WHOLE_NUMBER_PATTERN = r"[+-]?[0-9]++\.0*+"


def write_csv(df: DataFrame, path: str, replace: bool = False, **options) -> None:
    """Write a folder of CSV files, preserving values exactly and always including the header."""
    writer = df.write.options(**WRITE_OPTIONS, **options)
    writer.csv(path, mode="overwrite" if replace else "error")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first line of the first file."""
    return spark.read.options(header=True, escape='"').csv(path).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the part files written by `write_csv`, one per task. A malformed value fails the job.

    Without a schema, types are inferred in an extra pass.
    """
    reader = spark.read.options(**READ_OPTIONS)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def typed(text: Column, dtype: str) -> Column:
    """Parse a field as a date, an amount or an id such as `3` or `3.0`. Returns null if invalid."""
    text = F.trim(text)
    if dtype == "date":
        return parse_date(text)
    if dtype == "double":
        return F.when(matches(text, _NUMBER_PATTERN), text.try_cast(dtype))
    integer_part = F.when(
        matches(text, _WHOLE_NUMBER_PATTERN), F.substring_index(text, ".", 1)
    )
    return F.when(text.contains("."), integer_part).otherwise(text).try_cast(dtype)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns. Blanks cast to null, and an unparseable date or amount fails the job.

    Values are projected through a generator so that filter pushdown can't bypass the validation.
    """

    def cast_or_fail(name: str) -> Column:
        text = F.col(f"`{name}`")
        dtype = column_types.get(name, "string")
        if dtype in ("string", "bigint"):
            return text if dtype == "string" else typed(text, dtype)
        cast_error = F.raise_error(
            F.concat(F.lit(f"Cannot read {name} as {dtype}: "), text)
        )
        return F.coalesce(typed(text, dtype), F.when(F.trim(text) != "", cast_error))

    values = F.struct(*[cast_or_fail(name).alias(name) for name in df.columns])
    return df.select(F.inline(F.array(values)))


def prepare_for_load(
    source: str, header: Sequence[str], parsed: DataFrame
) -> DataFrame:
    """Build the load's input rows from the `fields` and file position (`place`) of each `record`.

    Ids are cast, while dates and amounts stay strings for the load to parse leniently. Short
    records are padded with nulls. Records with extra fields or an invalid id are captured in
    `CORRUPT_RECORD_COLUMN`.
    """
    fields, record = F.col("fields"), F.col("record")
    id_columns = [
        name for name in header if schemas.get_raw_columns(source).get(name) == "bigint"
    ]
    values = {
        x: typed(fields[x], "bigint") if x in id_columns else fields[x] for x in header
    }
    is_corrupt = fields[CORRUPT_RECORD_COLUMN].isNotNull() & (
        F.size(split_fields(record)) > len(header)
    )
    for name in id_columns:
        is_corrupt |= values[name].isNull() & (F.trim(fields[name]) != "")
    values = {
        "row_id": F.col("place"),
        **values,
        CORRUPT_RECORD_COLUMN: F.when(is_corrupt, record),
    }
    return parsed.select(*[value.alias(name) for name, value in values.items()])


def parse_text_fields(record: Column, tokens: Column, header: Sequence[str]) -> Column:
    """Parse a record into a struct of string fields.

    If the field count doesn't match the header, `CORRUPT_RECORD_COLUMN` holds the raw record.
    `tokens` is the record split on every comma. Records without quotes use these directly, so most
    records skip the CSV parser.
    """
    options = {name: READ_OPTIONS[name] for name in ("escape", "nullValue")}
    options |= {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    schema = schemas.to_ddl(dict.fromkeys([*header, CORRUPT_RECORD_COLUMN], "string"))
    use_fast_path = ~record.contains('"') & (F.size(tokens) == len(header))
    unquoted_fields = F.struct(
        *[empty_to_null(F.get(tokens, i)).alias(name) for i, name in enumerate(header)],
        F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN),
    )
    return F.when(use_fast_path, unquoted_fields).otherwise(
        F.from_csv(record, schema, options)
    )


@dataclass(frozen=True)
class RawFiles:
    """Reader for raw CSV sources, each located by a file path, a folder or a glob.

    All files of a source share a header, whose columns may be in any order. Declared columns are
    cast to their declared type and others stay strings. `missing_values` lists values, such as
    `NA`, to read as null. Large files are read in parallel, even if they have multiline fields.
    """

    locations: Mapping[str, str]
    missing_values: Sequence[str] = ()

    @classmethod
    def in_folder(
        cls, folder: str, sources: Sequence[str] = schemas.SOURCES, **options
    ) -> Self:
        """Create a reader for the default layout, `<folder>/<source>_raw.csv`."""
        return cls(
            {source: f"{folder}/{source}_raw.csv" for source in sources}, **options
        )

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read a source for reporting. Any invalid date, amount or field count fails the job."""
        split_index = build_split_index(spark, self.locations[source])
        parsed = self._parse(split_index.records(numbered=False), split_index.header)
        error_message = F.concat(
            F.lit("A record has too few or too many fields: "), "record"
        )
        field_count_check = F.assert_true(
            F.col("fields")[CORRUPT_RECORD_COLUMN].isNull(), error_message
        ).isNull()
        fields = (
            parsed.filter(field_count_check)
            .select("fields.*")
            .drop(CORRUPT_RECORD_COLUMN)
        )
        return cast_columns(fields, schemas.get_raw_columns(source))

    def read_for_load(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read all sources in the format described by `prepare_for_load`.

        Without a `row_id` column, a row is identified by its file and its position in that file,
        which remain stable as more files arrive.
        """

        def read_source(source: str) -> DataFrame:
            split_index = build_split_index(spark, self.locations[source])
            records = split_index.records(numbered="row_id" not in split_index.header)
            if "file" in records.columns:
                records = records.withColumn("place", F.struct("file", "record_no"))
            return prepare_for_load(
                source, split_index.header, self._parse(records, split_index.header)
            )

        readers = [partial(read_source, source) for source in self.locations]
        return dict(zip(self.locations, run_concurrently(spark, *readers)))

    def _parse(self, records: DataFrame, header: Sequence[str]) -> DataFrame:
        tokenized = records.withColumn("parts", F.split("record", ","))
        text_fields = parse_text_fields(F.col("record"), F.col("parts"), header)
        parsed = with_expensive_column(tokenized, "fields", text_fields).drop("parts")
        fields = F.col("fields")
        for name in header if self.missing_values else ():
            text = F.col("fields")[name]
            fields = fields.withField(
                f"`{name}`", F.when(~text.isin(*self.missing_values), text)
            )
        return parsed.withColumn("fields", fields)
