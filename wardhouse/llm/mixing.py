"""Resample sources to target mixture weights using entropy balancing.

Among all sampling rates that meet each source's token target, this picks the closest in KL divergence to sampling
every document once (Hainmueller, "Entropy balancing for causal effects", 2012). The rates have the form
`min(max_copies, exp(tilt * size))` with one tilt per source, the dual variable of its constraint. Newton's method
solves for all tilts together; each iteration is one aggregation over a histogram by source and document size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import first_match
from wardhouse.functions.hashing import uniform_hash
from wardhouse.llm.steps import pack_columns, store, unpack_columns
from wardhouse.operators.joins import Salt, lookup
from wardhouse.operators.sequences import Ordering, with_running_aggregates

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_ZERO_RATE_TILT = -1000.0
_BUCKETS_PER_PRIORITY_UNIT = 256


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. `budget` is the output size as a multiple of the corpus size.

    No document is sampled more than `max_copies` times. With a `length_bias` of 1, long documents are dropped or
    repeated first, which affects the fewest documents. With 0, all documents in a source get the same rate.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_bias: float = 1.0
    seed: int = 0

    def leverage(self) -> Column:
        """Return the sensitivity of a document's log sampling rate to its source's tilt, given its `size`."""
        return F.pow("size", self.length_bias)

    def rate(self) -> Column:
        """Return a document's expected number of copies, given its `size` and `tilt`."""
        exponent = F.col("tilt") * self.leverage()
        limits = [
            (F.col("size") == 0, 0.0),
            (exponent >= math.log(self.max_copies), float(self.max_copies)),
        ]
        return first_match(limits, F.exp(exponent))


def cycle_weights(
    docs: DataFrame, period: int, source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` that cycles from 1 to `period`, ordered by name with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select(F.col(source_column).alias("source"))
        .distinct()
        .withColumn("weight", (rank - 1) % period + 1)
    )


def _allocate_budget(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's capacity (water-filling).

    Sources saturate in order of capacity per unit of weight. Assuming too many or too few are saturated underestimates
    the tokens per unit of weight, so the true level is the maximum over all positions in that order. The unpartitioned
    windows process only one row per source.
    """
    sizes = histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    totals = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = lookup(sizes, totals, ["source"], match_nulls=True).withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    capacity = F.col("source_size") * config.max_copies
    window = Window.orderBy(F.try_divide(capacity, "weight").asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.coalesce(
        F.sum(capacity).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    remaining_weight = F.sum("weight").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.try_divide(
        F.sum("source_size").over(full_window) * config.budget - allocated,
        remaining_weight,
    )
    quota = F.coalesce(F.max("level").over(full_window) * F.col("weight"), F.lit(0.0))
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least(capacity, quota).alias("target")
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's `tilt` and its token shortfall, `owed`, when every rate is rounded down.

    `low` and `high` bracket the tilt. Falls back to bisection when the cap on copies pushes a Newton step outside them.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    expected = F.col("expected")
    max_tilt = math.log(config.max_copies)
    edge_cases = [
        (target == 0, _ZERO_RATE_TILT),
        (target >= F.col("source_size") * config.max_copies, max_tilt),
    ]
    min_tilt = F.least(F.log(F.try_divide(target, "source_size")) - 1, F.lit(0.0))
    state = store(
        targets.withColumns(
            {
                "tilt": first_match(edge_cases, 0.0),
                "low": min_tilt,
                "high": F.lit(max_tilt),
            }
        )
    )

    sampled_tokens = F.col("tokens") * config.rate()
    aggregates = [
        F.sum(sampled_tokens).alias("expected"),
        F.sum(
            F.when(
                tilt * config.leverage() <= max_tilt, sampled_tokens * config.leverage()
            )
        ).alias("slope"),
        F.sum(F.col("tokens") * F.floor(config.rate())).alias("certain"),
    ]
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "slope"
    )
    next_tilt = first_match(
        [(converged, tilt), ((low < newton) & (newton < high), newton)],
        (low + high) / 2,
    )
    updates = {
        "solved": converged,
        "low": low,
        "high": high,
        "tilt": next_tilt,
        "owed": target - F.col("certain"),
    }

    state_columns = state.columns
    for _ in range(_MAX_NEWTON_STEPS):
        joined = lookup(
            histogram,
            state.select(state_columns),
            ["source"],
            "inner",
            match_nulls=True,
        )
        state = store(
            joined.groupBy(state_columns).agg(*aggregates).withColumns(updates)
        )
        if state.filter("NOT solved").isEmpty():
            return state.select(*targets.columns, "tilt", "owed")
    raise ArithmeticError(
        f"the rates did not meet their targets in {_MAX_NEWTON_STEPS} steps"
    )


def _with_sampling_rates(
    docs: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each document's sampling `rate` and its priority, `ticket`, for one extra copy. Lower values go first.

    Selecting in ascending order gives an inclusion probability close to the fractional part of the rate (Rosén, "On
    sampling with probability proportional to size", 1997). Integer rates get a null priority.
    """

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    joined = lookup(
        docs, plan, ["source"], "inner", match_nulls=True, salt=Salt("draw")
    )
    priority = log_odds(F.col("draw")) - log_odds(F.col("rate") % 1)
    return joined.withColumn("rate", config.rate()).withColumn("ticket", priority)


def _find_priority_cutoffs(docs_with_rates: DataFrame) -> DataFrame:
    """Return each source's priority cutoff, `last_ticket`, at which the selected tokens best match its shortfall."""
    candidates = docs_with_rates.filter(F.isnotnull("ticket")).select(
        "source", "ticket", "size", "owed"
    )
    ordering = Ordering(
        ["source"], "ticket", F.floor(F.col("ticket") * _BUCKETS_PER_PRIORITY_UNIT)
    )
    selected = with_running_aggregates(
        candidates, ordering, before=(F.sum, "size")
    ).filter("coalesce(before, 0) + size / 2 <= owed")
    return selected.groupBy("source").agg(F.max("ticket").alias("last_ticket"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add the columns `size` (in tokens), `source_size`, `target`, `rate` and `copies` to each document.

    `weights` has the columns `source` and `weight`; sources missing from it are not sampled. Each source's sampled
    token count is within half a document of its target, and the result is deterministic.

    Null sources and ids are treated as ordinary values. A null or negative size counts as 0 and yields no copies.
    Rows with the same id, source and size each get the same number of copies. Existing columns with the output names
    are overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """
    packed = pack_columns(
        docs,
        source=F.col(source_column),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=uniform_hash(F.lit(config.seed), id_column),
    )
    sizes = store(packed.drop("row"))
    histogram = store(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    tilts = _solve_tilts(
        histogram, _allocate_budget(histogram, weights, config), config
    )
    plan = store(
        lookup(
            tilts,
            _find_priority_cutoffs(_with_sampling_rates(sizes, tilts, config)),
            ["source"],
            match_nulls=True,
        )
    )
    copies = F.floor("rate") + F.when(
        F.col("ticket") <= F.col("last_ticket"), 1
    ).otherwise(0)
    stats_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unpack_columns(
        _with_sampling_rates(packed, plan, config),
        **stats_columns,
        copies=copies.cast("int"),
    )


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its `copies` column."""
    packed = pack_columns(df, copies=F.col("copies"))
    return unpack_columns(
        packed.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )
