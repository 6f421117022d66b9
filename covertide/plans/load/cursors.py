"""Selection of a source's cursor: the time column that incremental loads use to find new rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from covertide.functions.text import lookup_names

# Candidate cursor columns per source, in priority order.
CURSOR_HINTS = {
    "employees": (
        "last_updated",
        "updated_at",
        "created_at",
        "hire_date",
        "start_date",
    ),
    "plans": ("last_updated", "updated_at", "start_date", "end_date"),
    "claims": (
        "last_updated",
        "updated_at",
        "service_date",
        "claim_date",
        "posted_date",
    ),
}
# If no hint applies, fall back to the first column whose lowercase name matches this pattern.
_TIME_COLUMN_PATTERN = r"(?s)date|time|_at(?!.)"


def choose_cursor(source: str, columns: Sequence[str]) -> str | None:
    """Return the name of the cursor column, or None if no column qualifies."""
    hinted = [name for name in CURSOR_HINTS.get(source, ()) if name in columns]
    inferred = [
        name for name in columns if re.search(_TIME_COLUMN_PATTERN, name.lower())
    ]
    return next(iter(hinted + inferred), None)


def choose_cursor_from_header(source: Column, header: Column) -> Column:
    """Apply the `choose_cursor` logic per row, for files that each have their own header."""
    hinted = F.array_intersect(lookup_names(source, CURSOR_HINTS), header)
    inferred = F.filter(header, lambda name: F.lower(name).rlike(_TIME_COLUMN_PATTERN))
    return F.get(F.concat(hinted, inferred), 0)
