"""Corpus queries over a folder containing `documents`, `pages`, `benchmark` and `labels` as `<name>.parquet`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import quality, warc
from wardhouse.llm.decontamination import ContaminationRule, find_contamination
from wardhouse.llm.extraction import extract_main_text, train_block_classifier
from wardhouse.llm.minhash import MinHasher
from wardhouse.llm.mixing import MixConfig, cycle_weights, mix_sources
from wardhouse.llm.near_duplicates import find_near_duplicates
from wardhouse.llm.repeats import remove_repeats
from wardhouse.llm.sharding import assign_shards, shard_for_key
from wardhouse.llm.steps import store
from wardhouse.llm.surrogates import replace_personal_data
from wardhouse.llm.toxicity import score_toxicity, train_toxicity
from wardhouse.llm.words import count_words
from wardhouse.session import session_secret
from wardhouse.sources.scratch import scratch_folder

SHARD_WEIGHTS = (1.0,) * 16
WEIGHT_PERIOD = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% similarity of five-word shingles and flag the first document in each cluster."""
    clusters_df = find_near_duplicates(
        read_table(spark, folder, "documents"), MinHasher(threshold_pct=85)
    )
    return clusters_df.withColumn("kept", F.equal_null("doc_id", "component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix with source weights cycling through 1, 2 and 3."""
    docs = store(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", count_words("text").alias("size")
        )
    )
    mixed_df = mix_sources(
        docs, cycle_weights(docs, WEIGHT_PERIOD), F.col("size"), MixConfig()
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, ContaminationRule()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards by key, and report its shard if a 17th were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(metadata_df, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_for_key("doc_id", (*SHARD_WEIGHTS, 1.0))
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, using revisit records for duplicate payloads, then read back the capture metadata."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_warc(read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC))
    return warc.describe_captures(warc.read_warc(spark, archive_dir)).drop("payload")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize each document using the session secret and report the number and kinds of PII replaced."""
    return replace_personal_data(
        read_table(spark, folder, "documents"), session_secret(spark)
    ).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced")), ",").alias("kinds"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing every 200-byte substring that is duplicated in the corpus."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of 20% of the ids for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "margin"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads and other boilerplate."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_classifier(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and whether it passes all prose rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality.evaluate_quality(
        read_table(spark, folder, "documents"), quality.PROSE_RULES, report=report
    )
    base_failed = quality.TOO_SHORT.applied(F.col) | quality.REPEATED_PHRASES.applied(
        F.col
    )
    return evaluated_df.select(
        "doc_id",
        *report,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )
