"""Date and UTC timestamp expressions. None depend on the session time zone or fail on bad text."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from covertide.functions.text import matches, strip

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
# Optional formats for timestamps without seconds or with up to six fractional digits.
PRECISE_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm[:ss[.SSSSSS]]",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]",
)

_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ZONE = r"(?:Z|[+-][01][0-9]:[0-5][0-9])"
_YEAR_FIRST = rf"\A({_YEAR})/([0-9]{{2}})/([0-9]{{2}})\z"
_MONTH_FIRST = rf"\A([0-9]{{2}})/([0-9]{{2}})/({_YEAR})\z"


def parse_date(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD` date; return null for anything else."""
    return F.when(matches(text, _DATE), text.try_cast("date"))


def parse_utc(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in one of the formats that senders use; return null for anything else.

    The formats are `YYYY-MM-DD`, `YYYY/MM/DD`, `MM/DD/YYYY`, and `YYYY-MM-DD HH:MM:SS` with a
    space or `T` and an optional `Z` or offset. The zone defaults to UTC and the time to midnight.
    `formats` adds Spark datetime patterns, which accept the same optional zone suffix.
    """
    text = F.col(text) if isinstance(text, str) else text
    normalized = F.regexp_replace(strip(text), _YEAR_FIRST, "$1-$2-$3")
    normalized = F.regexp_replace(normalized, _MONTH_FIRST, "$3-$1-$2")
    with_time = F.regexp_replace(normalized, rf"\A{_DATE}\z", "$0T00:00:00")
    with_zone = F.regexp_replace(with_time, rf"\A{_DATE}{_TIME}\z", "$0Z")
    iso_text = F.regexp_extract(with_zone, rf"\A{_DATE}{_TIME}{_ZONE}\z", 0)
    # Fast path: most values are plain dates, which need no normalization.
    midnight = midnight_utc(text.try_cast("date"))
    parsed = F.when(matches(text, _DATE), midnight).otherwise(
        iso_text.try_cast("timestamp_ltz")
    )
    stripped = F.when(~strip(text).startswith("0000-"), strip(text))
    fallback_text = F.when(stripped.rlike(rf"{_ZONE}\z"), stripped).otherwise(
        F.concat(stripped, F.lit("Z"))
    )
    return F.coalesce(
        parsed,
        *[F.try_to_timestamp(fallback_text, F.lit(f"{fmt}XXX")) for fmt in formats],
    )


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal that is exact for any year."""
    return F.timestamp_micros(F.lit((dt - EPOCH) // MICROSECOND))


def midnight_utc(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def to_utc_instant(col_name: str, dtype: str, formats: Sequence[str] = ()) -> Column:
    """Convert a column of the given Spark type to a timestamp, assuming UTC if it has no zone."""
    value = F.col(f"`{col_name}`")
    if dtype == "timestamp":
        return value
    if dtype == "timestamp_ntz":
        return F.concat(value.cast("string"), F.lit("Z")).cast("timestamp_ltz")
    return (
        midnight_utc(value)
        if dtype == "date"
        else parse_utc(value.cast("string"), formats)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from `start` to `end`."""
    return F.datediff(end, start).cast("bigint")


def months_since_epoch(date: Column | str) -> Column:
    """Return calendar months since January 1970, for use in month arithmetic and ranges."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(epoch_month: Column | str) -> Column:
    """Return the first day of the month for a `months_since_epoch` value."""
    return F.add_months(F.lit("1970-01-01").cast("date"), epoch_month)
