"""Parse CSV text stored in a column and cast its fields, with RFC 4180 quoting.

Spark's CSV reader requires one schema for all files. These expressions handle files that each have
their own header. The splitting patterns use only possessive quantifiers, so text of any length is
matched without backtracking or recursion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from covertide.functions.text import matches

# Null markers used in sender files.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "null", "NaN")

_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:(?<![^,\n]){_QUOTED}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_INTEGER = r"-?[0-9]{1,18}"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, header first, dropping the BOM, line endings and empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(text, "\\A\ufeff", ""), F.lit(_RECORD), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, with no other cleaning."""

    def unquote(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(matches(field, _QUOTED), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        plain_fields
    )


def missing_to_null(field: Column) -> Column:
    """Replace any of the `MISSING_VALUES` markers with null."""
    return F.when(~field.isin(*MISSING_VALUES), field)


def parse_integer(field: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits; return null for anything else."""
    return F.when(matches(field, _INTEGER), field.try_cast("bigint"))


def parse_whole_number(field: Column) -> Column:
    """Parse like `parse_integer`, but also accept `3.0`, as exported by float-only tools."""
    return parse_integer(F.regexp_replace(field, r"\.0++\z", ""))


def parse_number(field: Column) -> Column:
    """Parse an integer or decimal; currency symbols and thousands separators produce null."""
    return F.when(matches(field, rf"{_INTEGER}(?:\.[0-9]+)?"), field.try_cast("double"))
