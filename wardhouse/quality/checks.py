"""Generic column-level data quality checks. Each returns its violations, so an empty result means the check passed.

Only `check_not_null` treats nulls as violations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import Salt, find_orphans


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("occurrences"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their `occurrences`."""
    return _count_occurrences(df.filter(F.isnotnull(column)), column).filter(
        F.col("occurrences") > 1
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(F.isnull(column))


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return the distinct values not in the accepted list, with their `occurrences`."""
    return _count_occurrences(df.filter(~F.col(column).isin(*values)), column)


def check_relationship(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    salt: Salt | None = None,
) -> DataFrame:
    """Return child rows whose foreign key has no matching parent."""
    parent_keys = parent_df.select(F.col(parent_column).alias(column))
    return find_orphans(
        child_df.filter(F.isnotnull(column)), parent_keys, column, salt or Salt()
    )


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is negative."""
    return df.filter(F.col(column) < 0)


def check_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return rows where the column is outside the inclusive bounds. NaN counts as out of range."""
    return df.filter(~F.col(column).between(low, high))
