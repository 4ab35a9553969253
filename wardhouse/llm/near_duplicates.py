"""Near-duplicate document detection using MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each text. Deduplicate texts with the same words, keeping the smallest id.
2. Bucket documents by signature band, then compare the full signatures of each bucket in a single task.
3. For buckets too large for one task, such as those caused by boilerplate, use exact prefix filtering instead: two
   similar sets must share one of their rarest shingles.
4. Group documents connected by these candidate edges into a family, and verify its edges on the full shingle sets.
   Large families are processed one cluster at a time, each around a pivot document.
5. The duplicate groups are the connected components of the verified edges.

Tasks emit one edge per document, never one per pair.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.components import find_star_components
from wardhouse.llm.minhash import (
    BYTES_PER_MINHASH,
    MinHasher,
    label_connected_components,
)
from wardhouse.llm.steps import (
    join_without_broadcast,
    map_rows,
    pack_columns,
    store,
    unpack_columns,
)
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import Salt, with_group_aggregates, lookup

BLOCK_DOCUMENTS = 256
_BLOCK_BYTES = 2_000_000
_UNMATCHED_PER_MATCHED = 16


def _link_within(
    members: DataFrame,
    group_keys: Sequence[str],
    content: str,
    compare: Callable[[list], np.ndarray],
) -> DataFrame:
    """Within each small group, link every `node` (`a`) to the first node of its connected component (`b`).

    `compare` builds an adjacency matrix from the group's `content` column. A node flagged as `pivot` sorts first.
    """

    def link_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("pivot", "descending"), ("node", "ascending")])
        roots = label_connected_components(compare(group[content].to_pylist()))
        return pa.table(
            {
                "a": group["node"],
                "b": group["node"].take(roots),
                "settled": group["pivot"].take(roots),
            }
        )

    node_type = members.schema["node"].dataType.simpleString()
    groups = members.select(*group_keys, "node", "pivot", content).groupBy(*group_keys)
    return groups.applyInArrow(
        link_group, f"a {node_type}, b {node_type}, settled boolean"
    )


def _find_shared_buckets(signatures: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return a row per `node` and LSH bucket with multiple `members`. Identical buckets share a `roster` hash."""
    band_bytes = hasher.band_rows * BYTES_PER_MINHASH
    band_minhashes = F.substring(
        "signature", F.col("band") * band_bytes + 1, band_bytes
    )
    banded = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(hasher.bands - 1)))
    )
    return with_group_aggregates(
        banded.select("node", F.xxhash64("band", band_minhashes).alias("bucket")),
        ["bucket"],
        F.count("*").alias("members"),
        F.xxhash64(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias("roster"),
        spread_by="node",
        having=F.col("members") > 1,
    ).drop("bucket")


def _build_shingle_sets(
    texts: DataFrame, hasher: MinHasher, *passthrough_columns: str
) -> DataFrame:
    """Compute hashed `shingles` per `node` and `version`. A node has multiple versions only if its id is duplicated."""
    rows = texts.select("node", "version", *passthrough_columns, "text")
    return store(
        map_rows(
            rows,
            ["text"],
            lambda text: (hasher.shingles(text),),
            "shingles array<long>",
        )
    )


def _link_by_prefix_filter(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return candidate edges that connect every similar pair of `texts`, without pairwise comparison.

    Under a global shingle order, the prefixes of two similar sets must overlap, where a prefix is one shingle longer
    than the number a match may lack. Each text is linked to the smallest node containing each shingle in its prefix.
    The rarest shingles sort first, so a text that shares only a passage with others is not linked to them.
    """
    shingle_sets = _build_shingle_sets(texts, hasher)
    max_missing = F.floor(
        F.size("shingles").cast("long") * (100 - hasher.threshold_pct) / 100
    ).alias("may_lack")
    postings = with_group_aggregates(
        shingle_sets.select("node", "version", max_missing, "shingles").withColumn(
            "shingles", F.explode("shingles")
        ),
        ["shingles"],
        F.count("*").alias("holders"),
        F.min("node").alias("first_holder"),
        spread_by="node",
    )
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("node", "version").orderBy("holders", "shingles")
    )
    prefixes = postings.withColumn("rarity", frequency_rank).filter(
        "rarity <= may_lack + 1"
    )
    return prefixes.select(F.col("node").alias("a"), F.col("first_holder").alias("b"))


def _is_prunable(hasher: MinHasher) -> Column:
    """Check whether a set's Jaccard similarity to a group of other sets has an upper bound below the threshold.

    The set has `size` shingles, of which `own` appear in none of the others. The bound assumes that one of the others
    contains all the remaining shingles and is as small as their minimum size, `smallest`, allows.
    """
    overlap = F.col("size") - F.col("own")
    return (
        100 * overlap
        < hasher.threshold_pct * (F.greatest("smallest", overlap) + F.col("own"))
    ).alias("hopeless")


def _prune_dissimilar_members(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Count the shingles unique to each member of a family as `own`, and drop members with too many to match."""
    shingle_sets = _build_shingle_sets(members, hasher, "family")
    text_keys = ["node", "version"]
    by_shingle = shingle_sets.withColumn("shingles", F.explode("shingles")).groupBy(
        "family", "shingles"
    )
    frequencies = by_shingle.agg(
        F.count("*").alias("holders"), *[F.min(name).alias(name) for name in text_keys]
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy(*text_keys)
        .agg(F.count("*").alias("own"))
    )
    sizes = shingle_sets.select("family", *text_keys, F.size("shingles").alias("size"))
    stats = with_group_aggregates(
        sizes, ["family"], F.min("size").alias("smallest"), spread_by="node"
    ).join(unique_counts, text_keys)
    flagged = members.join(
        stats.select(*text_keys, "own", _is_prunable(hasher)), text_keys, "left"
    )
    return store(
        flagged.filter("hopeless IS NOT TRUE").drop("hopeless").fillna({"own": 0})
    )


def _flag_near_matched(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Add a `near` flag for members that could be similar to a matched (`settled`) member of their family."""
    shingle_sets = _build_shingle_sets(members, hasher, "family", "settled")
    text_keys = ["node", "version"]
    # Deduplicate rows with the same id and text to avoid double-counting their shingles.
    unmatched = (
        shingle_sets.filter("NOT settled")
        .dropDuplicates(text_keys)
        .withColumn("size", F.size("shingles"))
    )
    matched = shingle_sets.filter("settled")
    shingle = F.explode("shingles").alias("shingle")
    matched_shingles = matched.select("family", shingle).distinct().hint("merge")
    unmatched_shingles = unmatched.select("family", *text_keys, "size", shingle)
    missing = lookup(
        unmatched_shingles,
        matched_shingles,
        ["family", "shingle"],
        "left_anti",
        salt=Salt("node"),
    )
    missing_counts = missing.groupBy("family", *text_keys, "size").agg(
        F.count("*").alias("own")
    )
    min_sizes = matched.groupBy("family").agg(
        F.min(F.size("shingles")).alias("smallest")
    )
    flagged = lookup(
        missing_counts, min_sizes, ["family"], salt=Salt("node", keys_like=shingle_sets)
    ).select(*text_keys, _is_prunable(hasher))
    return store(
        members.join(flagged, text_keys, "left")
        .withColumn("near", F.expr("hopeless IS NOT TRUE"))
        .drop("hopeless")
    )


def _num_blocks(condition: Column, block_documents: int) -> Column:
    blocks_by_size = F.sum(F.when(condition, F.col("n_bytes"))) / _BLOCK_BYTES
    return F.ceil(F.greatest(F.count_if(condition) / block_documents, blocks_by_size))


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _link_by_pivot(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Partition each family into `blocks`, replicate its pivot to every block, and link within each block.

    The pivot is the most central member. Members connected to it are flagged as matched (`settled`).
    """
    pivot_node = F.min(F.struct(-F.col("collisions"), "own", "node"))["node"].alias(
        "centre"
    )
    with_pivot = with_group_aggregates(
        members, ["family"], pivot_node, spread_by="node"
    )
    with_pivot = with_pivot.withColumn("pivot", F.col("node") == F.col("centre"))
    block_ids = F.when(
        F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(_assign_block("blocks")))
    blocks = with_pivot.withColumn("block", F.explode(block_ids))
    return store(
        _link_within(blocks, ["family", "block"], "text", hasher.compare_texts)
    )


def _with_block_counts(members: DataFrame, block_documents: int) -> DataFrame:
    """Add each family's unmatched and matched block counts, and drop fully matched families."""
    return with_group_aggregates(
        members.drop("loose_blocks", "settled_blocks"),
        ["family"],
        _num_blocks(~F.col("settled"), block_documents).alias("loose_blocks"),
        _num_blocks(F.col("settled"), block_documents).alias("settled_blocks"),
        spread_by="node",
        having=F.col("loose_blocks") > 0,
    )


def _link_block_pairs(
    with_counts: DataFrame, hasher: MinHasher, *, among_loose: bool
) -> DataFrame:
    """Compare each unmatched block with its family's matched blocks and, if `among_loose`, its unmatched blocks."""
    is_matched = F.col("settled")
    last_unmatched_block = F.col("loose_blocks") - 1
    # Unmatched block ids count up from 0; matched block ids count down from -1.
    block_id = F.when(is_matched, -1 - _assign_block("settled_blocks")).otherwise(
        _assign_block("loose_blocks")
    )
    targets_for_unmatched = F.sequence(
        -F.col("settled_blocks"), last_unmatched_block if among_loose else F.lit(-1)
    )
    target_blocks = F.when(
        is_matched, F.sequence(F.lit(0), last_unmatched_block)
    ).otherwise(targets_for_unmatched)
    block_pairs = with_counts.withColumn("other", F.explode(target_blocks))
    block_pairs = block_pairs.withColumns(
        {"low": F.least(block_id, "other"), "high": F.greatest(block_id, "other")}
    )
    return _link_within(
        block_pairs, ["family", "low", "high"], "text", hasher.compare_texts
    )


def _verify_in_blocks(
    members: DataFrame, hasher: MinHasher, block_documents: int
) -> Iterator[DataFrame]:
    """Yield verified edges for large families. Blocks matched to the same pivot are never compared with each other.

    If a pivot matches a large cluster and leaves many members unmatched, only those near the cluster are compared
    with it, and all unmatched members move on to a new pivot. Otherwise a new pivot would gain little, so the
    unmatched members are compared with every other block.
    """
    needs_new_pivot = F.expr(
        f"settled_blocks > 1 AND loose_blocks BETWEEN 2 AND {_UNMATCHED_PER_MATCHED} * settled_blocks"
    )
    while True:
        yield (pivot_edges := _link_by_pivot(members, hasher))
        if pivot_edges.filter("NOT settled").isEmpty():
            return
        match_status = pivot_edges.groupBy(F.col("a").alias("node")).agg(
            F.bool_or("settled").alias("settled")
        )
        with_counts = store(
            _with_block_counts(members.join(match_status, "node"), block_documents)
        )
        yield _link_block_pairs(
            with_counts.filter(~needs_new_pivot), hasher, among_loose=True
        )
        if with_counts.filter(needs_new_pivot).isEmpty():
            return
        flagged = _flag_near_matched(with_counts.filter(needs_new_pivot), hasher)
        yield _link_block_pairs(
            _with_block_counts(flagged.filter("near"), block_documents),
            hasher,
            among_loose=False,
        )
        # Deprioritize members near this cluster, as they would make poor pivots for the next one.
        updates = {
            "blocks": F.col("loose_blocks"),
            "collisions": F.expr("if(near, 0, collisions)"),
        }
        members = (
            flagged.filter("NOT settled").withColumns(updates).select(members.columns)
        )


def _verify_candidates(
    families: DataFrame, texts: DataFrame, hasher: MinHasher, block_documents: int
) -> DataFrame:
    """Return edges that connect members of a family if and only if a chain of similar texts connects them."""
    blocks = _num_blocks(F.lit(True), block_documents).alias("blocks")
    members = store(
        with_group_aggregates(
            families.join(texts, "node"), ["family"], blocks, spread_by="node"
        )
    )
    members = members.withColumn("pivot", F.lit(False))
    edges = [
        store(
            _link_within(
                members.filter("blocks = 1"), ["family"], "text", hasher.compare_texts
            )
        )
    ]
    if not (large_families := members.filter("blocks > 1")).isEmpty():
        edges.extend(
            _verify_in_blocks(
                _prune_dissimilar_members(large_families, hasher),
                hasher,
                block_documents,
            )
        )
    return union_all(edges)


def _find_similarity_links(
    signatures: DataFrame, texts: DataFrame, hasher: MinHasher, block_documents: int
) -> DataFrame:
    buckets = store(_find_shared_buckets(signatures, hasher))
    is_oversized = F.col("members") > block_documents
    collision_stats = buckets.groupBy("node").agg(
        F.sum("members").alias("collisions"), F.bool_or(is_oversized).alias("crowded")
    )
    with_metadata = texts.withColumns(
        {"version": F.hash("text"), "n_bytes": F.length("text")}
    )
    candidates = store(
        join_without_broadcast(with_metadata, collision_stats, "node", "inner")
    )

    small_buckets = (
        buckets.filter(~is_oversized)
        .select("roster", "node", F.lit(False).alias("pivot"))
        .distinct()
    )
    signature_edges = _link_within(
        small_buckets.join(signatures, "node"),
        ["roster"],
        "signature",
        hasher.compare_signatures,
    )
    components = find_star_components(
        union_all(
            [
                signature_edges,
                _link_by_prefix_filter(candidates.filter("crowded"), hasher),
            ]
        )
    )
    families = (
        components.select(F.explode(F.array("node", "component")), "component")
        .toDF("node", "family")
        .distinct()
    )
    return _verify_candidates(families, candidates, hasher, block_documents)


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per document with its id, `n_shingles` and `component_id`, the smallest id in its group.

    Texts are compared in full, regardless of length. A null or wordless text has no shingles and forms its own group.
    The similarity threshold is inclusive. Rows that share an id are all returned and count as one document, which
    can match on any of their texts. Rows with a null id are never linked and have a null component. Other columns are
    ignored, and empty input gives empty output. `block_documents` controls task size and does not affect the result.
    """
    texts = docs.select(
        F.col(id_column).alias("node"), F.col(text_column).cast("binary").alias("text")
    )
    sketches = store(
        map_rows(
            texts,
            ["text"],
            hasher.sketch,
            "n_shingles long, digest binary, signature binary",
        )
    )
    first_copy = F.min(F.when(F.col("n_shingles") > 0, F.col("node"))).alias(
        "first_copy"
    )
    sketches = store(
        with_group_aggregates(sketches, ["digest"], first_copy, spread_by="node")
    )

    exact_edges = sketches.select(
        F.col("node").alias("a"), F.col("first_copy").alias("b")
    )
    representatives = sketches.filter("node = first_copy").select("node", "signature")
    similarity_edges = _find_similarity_links(
        representatives, texts.filter(F.isnotnull("node")), hasher, block_documents
    )
    return lookup(
        sketches,
        find_star_components(union_all([exact_edges, similarity_edges])),
        ["node"],
    ).select(
        F.col("node").alias(id_column),
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` group, with all its columns.

    Rows that share an id are deduplicated deterministically. Rows with a null id are all kept and bypass the shuffle,
    which would send them all to a single task.
    """
    groups = find_near_duplicates(
        docs, hasher, id_column=id_column, text_column=text_column
    )
    duplicate_ids = groups.filter(F.col(id_column) != F.col("component_id")).select(
        F.col(id_column).alias("node")
    )
    rows = pack_columns(docs, node=F.col(id_column))
    # A plain join produces the partitioning the window needs, so the texts are shuffled only once.
    representatives = rows.filter("node IS NOT NULL").join(
        duplicate_ids.hint("merge"), "node", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return unpack_columns(
        representatives.withColumn("choice", row_number).filter("choice = 1")
    ).union(unpack_columns(rows.filter("node IS NULL")))
