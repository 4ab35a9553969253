"""Assign records to weighted shards using rendezvous hashing.

Each shard is scored from the record's key, and the highest score wins (Schindelhauer and Schomaker, "Weighted
distributed hash tables", 2005). Scores are independent across shards, so adding a shard or increasing its weight only
moves records into that shard, and decreasing its weight only moves records out of it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column, let
from wardhouse.functions.hashing import uniform_hash
from wardhouse.llm.steps import pack_columns, unpack_columns
from wardhouse.operators.sequences import Ordering, with_running_aggregates

_BUCKET_BITS = 12


def shard_for_key(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into `weights`. Keys are cast to strings, and null is a valid key.

    A shard's expected share of the keys is proportional to its weight. Set the weight to 0 to retire a shard.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("shards need weights that are not negative and not all zero")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            score = F.try_divide(F.log(uniform_hash(key_hash, shard)), weight)
            return F.struct(score.alias("score"), shard.alias("shard"))

        return F.array_max(
            F.transform(F.lit([float(weight) for weight in weights]), score_shard)
        )

    return let(F.xxhash64(as_column(key).cast("string")), select_shard)["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    *,
    id_column: str = "doc_id",
    key_column: str | None = None
) -> DataFrame:
    """Add each record's `shard` and `slot`, its zero-based row number in the shard in deterministic shuffled order.

    Records are sharded by id unless `key_column` specifies a key to co-locate them by. Row numbers are computed over
    thousands of buckets per shard, so a shard is never sorted in a single task.

    Records with duplicate or null ids share a shard and get distinct slots, in the same order on every run. Values in
    other columns, even null, empty or very long ones, only break ties. Existing `shard` and `slot` columns are
    overwritten and all others are preserved. Empty input produces empty output.
    """
    packed_df = pack_columns(
        df,
        shard=shard_for_key(key_column or id_column, weights),
        draw=F.xxhash64(id_column),
        one=F.lit(1),
    )
    packed_df = packed_df.withColumn(
        "place", F.struct("draw", F.xxhash64(F.col("row").cast("string")))
    )
    ordering = Ordering(["shard"], "place", F.shiftright("draw", 64 - _BUCKET_BITS))
    numbered_df = with_running_aggregates(packed_df, ordering, slot=(F.sum, "one"))
    return unpack_columns(
        numbered_df, shard=F.col("shard"), slot=F.coalesce("slot", F.lit(0))
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
