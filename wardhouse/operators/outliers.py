"""Sigma clipping: iteratively remove values far from their group's mean until no outliers remain.

Clipping runs on value counts rather than individual rows. Measurements have low precision, so a group's distinct
values usually fit in one task. High-cardinality groups are clipped with one distributed query per iteration.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize

_STATS_SCHEMA = "total long, kept long, passes int, mean double, sd double"


def _trim_within_tasks(
    counts: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        weights = group["count"].to_numpy()
        total_count, passes = weights.sum(), np.int32(0)
        while True:
            kept_count = weights.sum()
            mean = np.clip(np.average(values, weights=weights), values[0], values[-1])
            sd = np.sqrt(np.dot(weights, (values - mean) ** 2) / max(kept_count - 1, 1))
            outlier_mask = np.abs(values - mean) > sd * num_stddevs
            if not outlier_mask.any():
                break
            values = values[~outlier_mask]
            weights = weights[~outlier_mask]
            passes = passes + 1
        stats = {
            "total": [total_count],
            "kept": [kept_count],
            "passes": [passes],
            "mean": [mean],
            "sd": [sd],
        }
        return pa.table({key: group[key][:1] for key in keys} | stats)

    schema = StructType(
        [*counts.select(*keys).schema, *StructType.fromDDL(_STATS_SCHEMA)]
    )
    return counts.groupBy(*keys).applyInArrow(trim_group, schema)


def _compute_group_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean, standard deviation, min and max from value counts, centring first for numerical stability."""
    value, weight = F.col("value"), F.col("count")
    mean = F.greatest(
        F.min(value), F.least(F.max(value), F.sum(value * weight) / F.sum(weight))
    )
    with_mean = lookup(
        counts,
        counts.groupBy(*keys).agg(mean.alias("mean")),
        keys,
        "inner",
        match_nulls=True,
    )
    return with_mean.groupBy(*keys).agg(
        F.sum(weight).alias("kept"),
        F.min("mean").alias("mean"),
        F.sqrt(
            F.sum(weight * (value - F.col("mean")) ** 2)
            / F.greatest(F.sum(weight) - 1, F.lit(1))
        ).alias("sd"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )


def _trim_across_tasks(
    counts: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Run distributed sigma clipping. Retained values form an interval, so iteration state is one row per group."""

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("mean")) > F.col("sd") * num_stddevs

    has_outliers = is_outlier("least") | is_outlier("greatest")
    stats = materialize(
        _compute_group_stats(counts, keys).withColumns(
            {"total": F.col("kept"), "passes": F.lit(0)}
        )
    )
    while not stats.filter(has_outliers).isEmpty():
        inliers = (
            lookup(counts, stats.filter(has_outliers), keys, "inner", match_nulls=True)
            .filter(
                F.col("value").between(F.col("least"), F.col("greatest"))
                & ~is_outlier("value")
            )
            .select(*counts.columns, "total", (F.col("passes") + 1).alias("passes"))
        )
        stats = materialize(
            stats.filter(~has_outliers).unionByName(
                _compute_group_stats(inliers, [*keys, "total", "passes"])
            )
        )
    return stats.drop("least", "greatest")


def trim_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_stddevs: float,
    max_values_per_task: int = 100_000,
) -> DataFrame:
    """Trim each group's finite values until all are within `num_stddevs` sample standard deviations of their mean.

    Returns one row per group with the `total` and `kept` counts, the number of `passes` that removed values, and the
    `mean` and `sd` of the retained values. `sd` is null when only one value remains.
    """
    counts = materialize(df.groupBy(*keys, F.col(value_col).alias("value")).count())
    large_keys = (
        counts.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_values_per_task)
        .select(*keys)
    )
    if large_keys.isEmpty():
        stats = _trim_within_tasks(counts, keys, num_stddevs)
    else:
        small_df, large_df = (
            lookup(counts, large_keys, keys, how, match_nulls=True)
            for how in ("left_anti", "left_semi")
        )
        stats = _trim_within_tasks(small_df, keys, num_stddevs).unionByName(
            _trim_across_tasks(large_df, keys, num_stddevs)
        )
    return stats.withColumn("sd", F.when(F.col("kept") > 1, F.col("sd")))
