"""Aggregate expressions that can share a single `agg` call. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column
from wardhouse.functions.numbers import percent

MONEY_TOTAL_TYPE = "decimal(38,2)"

_ROUNDING_TOLERANCE = 1e-9


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching `where`, or zero rather than null if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def rate_pct(condition: Column) -> Column:
    """Return the percentage of rows matching `condition`. Rows where it is null still count in the denominator."""
    return percent(F.count_if(condition), F.count("*"))


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Return the mean of a double column to `scale` decimal places, rounding half away from zero.

    A mean within 1e-9 of a rounding tie is treated as that tie, so summation order cannot change the result.
    """
    mean = F.avg(value)
    return F.round(mean + F.signum(mean) * _ROUNDING_TOLERANCE, scale)
