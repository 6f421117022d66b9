"""Window expressions for time series with one row per key and day or month.

Partition size is bounded by the date range regardless of the raw row count, so it is safe to
partition a window by key.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def range_sum(
    value: Column | str, window: WindowSpec, start_offset: int, end_offset: int
) -> Column:
    """Sum `value` over an inclusive range frame, returning 0 if the frame is empty.

    Offsets are relative to the current row's ordering value; negative offsets precede it.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    for any frame width, and is exact for integers.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    return cumulative_sum(end_offset) - cumulative_sum(start_offset - 1)


def assign_run_id(is_run_start: Column, window: WindowSpec) -> Column:
    """Return a run ID for consecutive rows that increments wherever `is_run_start` is true."""
    return F.count_if(is_run_start).over(cumulative_window(window))
