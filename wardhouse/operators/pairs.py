"""Distributed, tiled generation of all pairs within or between groups, for the few jobs that need them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import with_group_aggregates
from wardhouse.sources.scratch import materialize

BUNDLE_MEMBERS = 200


def expand_pairs(
    group_pairs: DataFrame, members: DataFrame, bucket_size: int = BUNDLE_MEMBERS
) -> DataFrame:
    """Expand each (`group_a`, `group_b`) pair into the Cartesian product (`a`, `b`) of the groups' members.

    `members` has the columns `group` and `member`. A group paired with itself yields each member pair once, in either
    order. Groups are split into hash buckets (the `bundle` column), and bucket pairs are repartitioned before being
    exploded. This distributes a large group across all tasks without shuffling the expanded pairs.
    """
    num_buckets = F.ceil(F.count("*") / bucket_size).alias("bundles")
    bucket = F.pmod(F.xxhash64("member"), "bundles").alias("bundle")
    with_counts = with_group_aggregates(
        members, ["group"], num_buckets, spread_by="member"
    )
    buckets = materialize(
        with_counts.groupBy("group", "bundles", bucket).agg(
            F.collect_list("member").alias("members")
        )
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*[f"{column}_{suffix}" for column in df.columns])

    tiles = group_pairs
    bucket_counts = buckets.select("group", "bundles").distinct()
    for side in ("a", "b"):
        tiles = tiles.join(add_suffix(bucket_counts, side), f"group_{side}")
    for side in ("a", "b"):
        tiles = tiles.withColumn(
            f"bundle_{side}",
            F.explode(F.sequence(F.lit(0), F.col(f"bundles_{side}") - 1)),
        )
        tiles = tiles.join(
            add_suffix(buckets.drop("bundles"), side),
            [f"group_{side}", f"bundle_{side}"],
        )

    # Set the partition count explicitly: unexploded tiles are small, so AQE would coalesce them into one task.
    num_partitions = int(
        group_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_cross_group = F.col("group_a") != F.col("group_b")
    return (
        tiles.filter(is_cross_group | (F.col("bundle_a") <= F.col("bundle_b")))
        .repartition(num_partitions, "group_a", "group_b", "bundle_a", "bundle_b")
        .withColumn("a", F.explode("members_a"))
        .withColumn("b", F.explode("members_b"))
        .filter(
            is_cross_group
            | (F.col("bundle_a") < F.col("bundle_b"))
            | (F.col("a") < F.col("b"))
        )
        .select(*group_pairs.columns, "a", "b")
    )
