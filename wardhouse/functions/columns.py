"""Helpers for referencing and combining columns."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_name(name: str) -> str:
    """Quote a column name from a source file, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `DataFrame.dropna`, this does not treat NaN as missing."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression returning the value of the first true condition, or `default` if none is true."""
    (condition, value), *rest = cases
    return reduce(
        lambda acc, case: acc.when(*case), rest, F.when(condition, value)
    ).otherwise(default)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
