"""Whitespace handling, label normalization and regex matching shared by all cleaning rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), including no-break spaces.
SPACES = (
    " \u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u202f\u205f\u3000"
)
# Every character with the Unicode White_Space property.
WHITE_SPACE = SPACES + "\t\n\v\f\r\u0085\u2028\u2029"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing Unicode spaces, but not tabs or line breaks."""
    return F.btrim(text, F.lit(SPACES))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return F.coalesce(strip(text) == "", F.lit(True))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a plan type or carrier for comparison: `'Dental '` becomes `'dental'`."""
    return F.lower(F.trim(text))


def lookup_names(key: Column, names_by_key: Mapping[str, Iterable[str]]) -> Column:
    """Look up the names for a key in a static mapping; return an empty array for unknown keys."""
    cases = [F.when(key == k, F.lit(list(names))) for k, names in names_by_key.items()]
    return F.coalesce(*cases, F.array().cast("array<string>"))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the text fully matches a regex; unlike `$`, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))
