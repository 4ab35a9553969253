"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the session's checkpoint
directory and read back, so losing an executor only requires recomputing the current stage.

Every stage preserves the input columns regardless of their names or contents, processes texts without truncation, and
returns an empty result for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.decontamination import ContaminationRule, drop_contaminated
from wardhouse.llm.minhash import MinHasher
from wardhouse.llm.mixing import MixConfig, cycle_weights, mix_sources, repeat_rows
from wardhouse.llm.near_duplicates import drop_near_duplicates
from wardhouse.llm.quality import PROSE_RULES, drop_low_quality
from wardhouse.llm.queries import SHARD_WEIGHTS, WEIGHT_PERIOD, read_table
from wardhouse.llm.sharding import assign_shards, write_shards
from wardhouse.llm.steps import pack_columns, store, unpack_columns
from wardhouse.llm.words import count_words
from wardhouse.session import create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a prose quality rule, including null and empty texts. Duplicate rows get the same outcome."""
    return drop_low_quality(docs, PROSE_RULES)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (80% similarity over five-word shingles).

    Only one row is kept for a duplicate ID. Rows with a null ID or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHasher(threshold_pct=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages. Texts with no words are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), ContaminationRule()
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2 and 3, with the null source last.

    A document appears at most three times and keeps its ID. Texts with no words are dropped, and duplicate rows get
    the same outcome.
    """
    packed_df = pack_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    mixed_df = mix_sources(
        packed_df,
        cycle_weights(docs, WEIGHT_PERIOD),
        count_words("row.text"),
        MixConfig(),
    )
    return unpack_columns(repeat_rows(mixed_df))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Rows with equal or null IDs share a shard but not a slot."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain the `benchmark` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages, and write the mix with one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the shards; it must not exist yet")
    args = parser.parse_args(argv)
    write_shards(run(create_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
