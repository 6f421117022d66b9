"""Expressions for monetary amounts, relative change and severity levels.

Amounts are summed as whole cents in 64-bit integers. These sums are exact, so totals and threshold
checks are deterministic regardless of row order or partitioning.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SeverityLimits(NamedTuple):
    """Upper bounds of the severity levels, as fractions. Only `high` is inclusive."""

    low: float = 0.2
    medium: float = 0.5
    high: float = 1.0


def is_finite(amount: Column | str) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above all other values."""
    return F.abs(amount) < float("inf")


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(amount), amount)


def to_cents(amount: Column) -> Column:
    """Convert a finite amount to whole cents, rounding its decimal representation half-up."""
    rounded = F.rint(amount * 100)
    # Fast path: nearly all amounts are already whole cents and can skip the slow decimal cast.
    is_whole_cents = (rounded / 100 == amount) & (F.abs(amount) < 1e12)
    cents_via_decimal = (amount.cast("decimal(20,2)") * 100).cast("bigint")
    return F.when(is_whole_cents, rounded.cast("bigint")).otherwise(cents_via_decimal)


def from_cents(cents: Column | str) -> Column:
    """Convert whole cents back to a currency amount."""
    return F.try_divide(cents, F.lit(100.0))


def relative_change(current: Column, baseline: Column) -> Column:
    """Return `(current - baseline) / baseline`, or null if either is null or the baseline is 0."""
    return F.try_divide(current - baseline, baseline)


def severity(difference: Column, limits: SeverityLimits = SeverityLimits()) -> Column:
    """Map the magnitude of a relative difference to a severity level; null maps to `Unknown`."""
    magnitude = F.abs(difference)
    return (
        F.when(magnitude > limits.high, "Critical")
        .when(magnitude >= limits.medium, "High")
        .when(magnitude >= limits.low, "Medium")
        .when(magnitude.isNotNull(), "Low")
        .otherwise("Unknown")
    )
