"""Skew-resistant running aggregates and lag operations per key.

A plain window sorts all rows for a key in one task. These operators split each key into range buckets, such as days.
Windows run within each bucket, and only one or two rows per bucket are combined to carry results across boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardhouse.functions.dates import day_of, utc_clock
from wardhouse.functions.numbers import magnitude_band


@dataclass(frozen=True)
class Ordering:
    """A per-key sort order on `column`, which must be non-null and unique within each key.

    `piece` assigns rows to range buckets and must be monotonically non-decreasing in `column`.
    """

    keys: Sequence[str]
    column: str
    piece: Column
    descending: bool = False

    def window(self, order_by: str, *extra_keys: str | Column) -> WindowSpec:
        """Build a window partitioned by `keys` and `extra_keys`, sorted in this ordering's direction, nulls first."""
        order = (
            F.desc_nulls_first(order_by)
            if self.descending
            else F.asc_nulls_first(order_by)
        )
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(order)


def by_local_time(
    keys: Sequence[str], time_col: str, *, descending: bool = False
) -> Ordering:
    """Order by a local timestamp, bucketed by day."""
    return Ordering(keys, time_col, day_of(time_col), descending)


def by_instant(
    keys: Sequence[str], instant_col: str, *, descending: bool = False
) -> Ordering:
    """Order by an instant, bucketed by UTC day."""
    return Ordering(keys, instant_col, day_of(utc_clock(instant_col)), descending)


def by_value(
    keys: Sequence[str], value_col: str, *, descending: bool = False
) -> Ordering:
    """Order by a finite number, bucketed into narrow magnitude ranges."""
    return Ordering(keys, value_col, magnitude_band(value_col), descending)


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggs: tuple[Callable[[str], Column], str]
) -> DataFrame:
    """Add aggregates over all strictly preceding rows for the key, specified as `new_column=(aggregate, column)`.

    Results are null for each key's first row. Each bucket is seeded with an offset row that summarizes all preceding
    buckets, so an aggregate must be able to merge its own partial results, as `sum`, `min` and `max` can.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()
        }

    bucketed = df.withColumns(
        {
            "_piece": ordering.piece,
            **{name: F.col(column) for name, (_, column) in aggs.items()},
        }
    )
    offsets = (
        bucketed.groupBy(*ordering.keys, "_piece")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()])
        .withColumns(aggregate_preceding(ordering.window("_piece")))
    )
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .repartition(*ordering.keys, "_piece")
        .withColumns(aggregate_preceding(ordering.window(ordering.column, "_piece")))
        .filter(F.isnotnull(ordering.column))
        .drop("_piece")
    )


def with_previous(
    df: DataFrame, ordering: Ordering, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`: a struct of `columns` from the key's previous row, or null for its first row.

    Most rows are resolved within their bucket. A second window over each bucket's first and last rows handles the
    bucket boundaries.
    """
    previous_row = F.lag(F.struct(*columns))
    window = ordering.window(ordering.column, "_piece")
    is_interior = (
        F.lag(ordering.column).over(window).isNotNull()
        & F.lead(ordering.column).over(window).isNotNull()
    )
    return (
        df.withColumn("_piece", ordering.piece)
        .repartition(*ordering.keys, "_piece")
        .withColumns(
            {
                output_col: previous_row.over(window),
                "_inner_piece": F.when(is_interior, F.col("_piece")),
            }
        )
        .withColumn(
            output_col,
            F.coalesce(
                output_col,
                previous_row.over(ordering.window(ordering.column, "_inner_piece")),
            ),
        )
        .drop("_piece", "_inner_piece")
    )


def value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, *, descending: bool = False
) -> DataFrame:
    """Return one row per key and distinct value, with its row count (`tied`) and preceding row count (`before`)."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("tied"))
    positions = with_running_aggregates(
        counts, by_value(keys, value_col, descending=descending), before=(F.sum, "tied")
    )
    return positions.fillna({"before": 0})


def previous_period(
    value_col: str, period_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return `value_col` from the key's previous available period. Null periods sort last.

    This is a plain window, intended for tables with one row per key and calendar period.
    """
    return F.lag(value_col).over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last(period_col))
    )
