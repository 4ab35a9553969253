"""Exact percentiles and approximate frequent values for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup
from wardhouse.operators.sequences import value_positions

# A frequent-items sketch of this size has a count error below 0.1 percent of the total row count.
_TRACKED_VALUES = 3000
_SKETCH_MERGE_BUCKETS = 256


def distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `value_positions` and `total` row count, as input for `exact_percentile`."""
    totals = (
        df.groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("total"))
    )
    return lookup(
        value_positions(df, keys, value_col), totals, keys, "inner", match_nulls=True
    )


def exact_percentile(value_col: str, quantile: float) -> Column:
    """Aggregate a `distribution` to the smallest value whose cumulative fraction of rows is at least `quantile`."""
    fraction = Fraction(str(quantile))
    meets_quantile = (F.col("before") + F.col("tied")) * fraction.denominator >= F.col(
        "total"
    ) * fraction.numerator
    return F.min(F.when(meets_quantile, F.col(value_col)))


def frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return `key_value` and `estimated_rows` for non-null values estimated to cover at least `min_fraction` of rows.

    Each task shuffles a single fixed-size sketch, regardless of the column's cardinality.
    """
    sketches = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(_TRACKED_VALUES)
        ).alias("sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(_TRACKED_VALUES)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_TRACKED_VALUES)
    )
    return (
        merged.select("total", F.inline(top_k))
        .filter(F.isnotnull("item") & (F.col("count") >= F.col("total") * min_fraction))
        .select(
            F.col("item").alias("key_value"), F.col("count").alias("estimated_rows")
        )
    )
