"""Numeric classification, bucketing and rounding.

Ratio operands are scaled to integers before division. Ties are then exact in floating point, so they are resolved
by the rounding mode rather than by representation error.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column, first_match

_BANDS_PER_DOUBLING = 1024


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def flag_range(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Flag a value as `low`, `high` or `normal`. The normal range is inclusive, and null bounds are ignored."""
    value = as_column(value)
    return (
        F.when(value < as_column(low), "low")
        .when(value > as_column(high), "high")
        .otherwise("normal")
    )


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first edge greater than the value. Nulls and all other values get the last label."""
    value = as_column(value)
    *edge_labels, default = labels
    return first_match(
        ((value < edge, label) for edge, label in zip(edges, edge_labels, strict=True)),
        default,
    )


def magnitude_band(value: ColumnOrName) -> Column:
    """Return a log-scale bucket number, non-decreasing over finite values, for range-partitioning ordered data.

    Each bucket spans less than 0.1% of its values' magnitude, and about four million buckets cover all doubles.
    """
    value = as_column(value).cast("double")
    shifted_log2 = F.log2(F.abs(value)) + 1075
    return F.coalesce(
        F.signum(value).cast("long") * F.floor(shifted_log2 * _BANDS_PER_DOUBLING),
        F.lit(0),
    )


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, exact over the full range of `long`."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, *, half_even: bool = False
) -> Column:
    """Divide two counts or cent-precision amounts to one decimal place. Return null if `denominator` is zero.

    Ties round away from zero, or to the even digit if `half_even` is set.
    """
    tenths = F.try_divide(
        (as_column(numerator) * 1000).cast("double"),
        (as_column(denominator) * 100).cast("double"),
    )
    return (F.bround(tenths) if half_even else F.round(tenths)) / 10


def percent(
    part: ColumnOrName, whole: ColumnOrName, *, half_even: bool = False
) -> Column:
    """Return `part` as a percentage of `whole`, with the same rounding as `ratio`."""
    return ratio(as_column(part) * 100, whole, half_even=half_even)


def growth_pct(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from `previous` to one decimal place, or null if `previous` is null or zero."""
    return percent(as_column(value) - as_column(previous), previous)
