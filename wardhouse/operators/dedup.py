"""Deterministic deduplication by key.

Spark optimizes a filter on a window's first row into a per-key limit that each task applies before the shuffle.
Even a hot key covering a third of the table shuffles only one row per task, so it costs no more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    tie_breakers = [
        F.asc_nulls_last(column) for column in df.columns if column not in keys
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, *tie_breakers)
    )
    return (
        df.withColumn("_choice", row_number)
        .filter(F.col("_choice") == 1)
        .drop("_choice")
    )


def dedup_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the other columns left to right, nulls last. Null keys form a group."""
    return _first_per_key(df, keys)


def dedup_latest(df: DataFrame, keys: Sequence[str], loaded_at: str) -> DataFrame:
    """Keep the latest row per key by `loaded_at`, breaking ties as in `dedup_first`."""
    return _first_per_key(df, keys, F.desc(loaded_at))


def latest_row(columns: Sequence[str], loaded_at: str) -> Column:
    """Aggregate to a struct containing the `columns` of the row that `dedup_latest` would keep.

    This is slightly slower, but works in streaming queries and alongside other aggregates, and is pruned if unused.
    """
    nulls_last = [
        field
        for column in columns
        for field in (F.isnull(column).alias(f"_lacks_{column}"), column)
    ]
    return F.min(F.struct((-F.unix_micros(loaded_at)).alias("_staleness"), *nulls_last))
