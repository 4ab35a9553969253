"""Ranking, top-N selection, equal-sized tiers and stratified sampling.

Ranks are computed on each group's distinct values and then joined back, so neither a large group nor a large set of
ties is ever sorted in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import integer_divide
from wardhouse.operators.joins import lookup
from wardhouse.operators.sequences import value_positions
from wardhouse.sources.scratch import materialize

_TOP_N_BUCKETS = 128


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: one plus the number of rows in the group with a greater `value_col`, which must be non-null."""
    positions = value_positions(df, keys, value_col, descending=True)
    ranks = positions.select(*keys, value_col, (F.col("before") + 1).alias(rank_col))
    return lookup(df, ranks, [*keys, value_col], match_nulls=True)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per group by descending `value_col`, including ties, with the rank in `rank_col`.

    The input is scanned once. Each group is split into hash buckets, and each task drops rows outside their bucket's
    top `n` before the shuffle. The remaining candidates are materialized and ranked by their distinct values.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value_col))
    bucket = F.pmod(F.hash(F.struct("*").cast("string")), _TOP_N_BUCKETS)
    bucket_rank = F.rank().over(window.partitionBy(*keys, bucket))
    candidates = materialize(
        df.withColumn("_place", bucket_rank).filter(F.col("_place") <= n).drop("_place")
    )
    ranks = (
        candidates.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") <= n)
        .select(
            *keys,
            value_col,
            (F.sum("_tied").over(window) - F.col("_tied") + 1).alias(rank_col)
        )
        .filter(F.col(rank_col) <= n)
    )
    return lookup(candidates, ranks, [*keys, value_col], "inner", match_nulls=True)


def split_into_tiers(df: DataFrame, value_col: str, num_tiers: int) -> DataFrame:
    """Split rows into equal-sized tiers by descending `value_col`, without sorting the rows themselves.

    Given `n` rows, the row at zero-based position `i` is in tier `num_tiers * i // n + 1`. Returns one row per `tier`
    and distinct value, with the row count in `members`. Ties may span multiple tiers.
    """
    positions = value_positions(df, [], value_col, descending=True)
    total = F.col("_total")
    start = F.col("before")
    end_exclusive = F.col("before") + F.col("tied")

    def get_tier(position: Column) -> Column:
        return integer_divide(position * num_tiers, total) + 1

    def get_tier_start(tier: Column) -> Column:
        return integer_divide((tier - 1) * total + (num_tiers - 1), F.lit(num_tiers))

    tier = F.col("tier")
    member_count = F.least(end_exclusive, get_tier_start(tier + 1)) - F.greatest(
        start, get_tier_start(tier)
    )
    return (
        positions.withColumn("_total", positions.select(F.max(end_exclusive)).scalar())
        .withColumn(
            "tier", F.explode(F.sequence(get_tier(start), get_tier(end_exclusive - 1)))
        )
        .select(tier.cast("int"), value_col, member_count.alias("members"))
        .filter(F.col("members") > 0)
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, n: int, seed: int
) -> DataFrame:
    """Sample `n` rows per group, or all rows of a smaller group, and add each row's sampling `weight`.

    Sampling uses a seeded hash of the unique `id_col`, so it is independent of row order and task retries. Each task
    keeps only the `n` rows with the lowest hashes per group before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(seed), id_col), id_col)
    sampled = (
        df.withColumn("_ticket", F.row_number().over(window))
        .filter(F.col("_ticket") <= n)
        .drop("_ticket")
    )
    weights = df.groupBy(*keys).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(n))).alias("weight")
    )
    return lookup(sampled, weights, keys, match_nulls=True)
