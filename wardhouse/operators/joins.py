"""Equi-joins that handle key skew on the left side.

Broadcasts are never forced: Spark broadcasts the right side when it is below the session's threshold, and otherwise
uses a shuffle join. Adaptive query execution (AQE) then splits the largest partitions, and join keys that are
expected to be hot are also salted.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.sources.scratch import materialize

_KEY_BUCKETS = 2**16
_HOT_KEY_FRACTION = 0.005
_NUM_SALTS = 512


@dataclass(frozen=True)
class Salt:
    """Salting configuration for hot join keys.

    The salt is derived from `column`. Leave it unset when rows may be exact duplicates, to salt by input partition
    ID instead.

    Hot keys are detected by counting keys on the left side. If that side is expensive to compute, set `keys_like` to
    a cheaper DataFrame with a similar key distribution.
    """

    column: str | None = None
    keys_like: DataFrame | None = None


def _parse_byte_size(size: str) -> float:
    """Parse a Spark size string, such as `256k` or `1.5 MiB`, into a number of bytes."""
    number, unit = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit or " ")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for `table` is within the auto-broadcast threshold."""
    spark = table.sparkSession
    plan = spark.sql("EXPLAIN COST SELECT * FROM {table}", table=table).first()[0]
    estimate = plan.partition("sizeInBytes=")[2][:40]
    return _parse_byte_size(estimate) <= _parse_byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt: Salt
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in `rows` and replicate their matches in `table` for every `_salt` value. Other keys get zero.

    Keys are counted by hash bucket, which keeps the counts compact, exact and deterministic across task retries.
    At most 200 buckets can be hot.
    """
    bucket = F.pmod(F.xxhash64(*keys), _KEY_BUCKETS)
    counts = (
        (rows if salt.keys_like is None else salt.keys_like)
        .groupBy(bucket.alias("bucket"))
        .count()
    )
    hot_buckets = counts.filter(
        F.col("count") >= counts.agg(F.sum("count") * _HOT_KEY_FRACTION).scalar()
    )
    num_salts = F.when(
        F.array_contains(hot_buckets.agg(F.collect_list("bucket")).scalar(), bucket),
        _NUM_SALTS,
    ).otherwise(1)
    return (
        rows.withColumn(
            "_salt", F.pmod(F.hash(salt.column or F.spark_partition_id()), num_salts)
        ),
        table.withColumn("_salt", num_salts).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
        ),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    salt: Salt | None = None,
) -> DataFrame:
    """Join `rows` to `table` on `keys`, keeping the column order of `rows`. Null keys match only with `match_nulls`.

    AQE splits a skewed partition only when both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A null-safe join is partitioned by derived expressions that no adjacent operator
    shares, so it always meets both conditions. It is therefore used even when nulls must not match.
    """
    if salt and not fits_broadcast(table):
        return lookup(
            *_salt_hot_keys(rows, table, keys, salt),
            [*keys, "_salt"],
            how,
            match_nulls=match_nulls,
        ).drop("_salt")
    if not match_nulls:
        table = table.filter(all_not_null(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggs: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add the group aggregates `aggs` to each row, like a window but without moving a whole group to one task.

    Rows are salted by `spread_by`. Each group's aggregates are replicated only for the salts it uses, then joined
    back. Null keys form a group. Groups that do not satisfy `having` are dropped.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(spread_by), _NUM_SALTS).cast("short")
    )
    groups = salted.groupBy(*keys).agg(*aggs, F.collect_set("_salt").alias("_salt"))
    groups = groups if having is None else groups.filter(having)
    # Prevent a broadcast: the group count grows with the input, and Spark's size estimate ignores the explode.
    replicated_groups = groups.withColumn("_salt", F.explode("_salt")).hint("merge")
    return lookup(
        salted, replicated_groups, [*keys, "_salt"], "inner", match_nulls=True
    ).drop("_salt")


def drop_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, salt: Salt | None = None
) -> DataFrame:
    """Keep child rows whose `key` exists in `parent_df`. Null keys never match."""
    return lookup(child_df, parent_df.select(key), [key], "left_semi", salt=salt)


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, salt: Salt | None = None
) -> DataFrame:
    """Return child rows whose `key` is null or missing from `parent_df`."""
    return lookup(child_df, parent_df.select(key), [key], "left_anti", salt=salt)


def missing_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct orphan keys, including null, materialized so that Spark knows their size.

    Only keys are shuffled. There are usually far fewer orphan keys than parent rows, so they can be broadcast to
    avoid shuffling the child rows.
    """
    return materialize(find_orphans(child_df.select(key).distinct(), parent_df, key))


def drop_few_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    source_df: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Drop orphans from a wide or expensive `child_df`. The cheaper `source_df` must contain all of its keys."""
    if fits_broadcast(parent_df.select(key)):
        return drop_orphans(child_df, parent_df, key)
    orphan_keys = missing_keys(source_df, parent_df, key)
    return lookup(
        child_df,
        orphan_keys,
        [key],
        "left_anti",
        match_nulls=True,
        salt=Salt(spread_by, keys_like=source_df),
    )


def flag_unlisted_keys(
    rows: DataFrame, keys_df: DataFrame, flag_col: str, salt: Salt
) -> DataFrame:
    """Add a boolean `flag_col` marking keys absent from `keys_df`, which must be distinct. Matching is null-safe."""
    flagged = lookup(
        rows,
        keys_df.withColumn(flag_col, F.lit(False)),
        keys_df.columns,
        match_nulls=True,
        salt=salt,
    )
    return flagged.fillna({flag_col: True})


def flag_has_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    flag_col: str,
    salt: Salt | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` marking child rows that have a parent. `parent_df` must be unique on `key`."""
    return lookup(
        child_df, parent_df.select(key, F.lit(True).alias(flag_col)), [key], salt=salt
    ).fillna({flag_col: False})
