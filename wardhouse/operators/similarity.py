"""An exact edit-distance similarity join that avoids all-pairs comparison within a block.

If a string is split into `max_edits + 1` segments, any match contains one segment unchanged at nearly the same position
(Li, Deng, Wang and Feng, "Pass-Join", 2011). This generates candidates with about a dozen signatures per string.
Strings that share a hot segment are matched by deletion variants instead (Bocek, Hunt and Stiller, "Fast Similarity
Search in Large Dictionaries", 2007). That produces more signatures, but only similar strings share one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import integer_divide
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize

_GRAM_SIZES = {"letter_bits": 1, "pair_bits": 2}


def _segment_signatures(
    texts: DataFrame, max_edits: int, specs: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Generate one signature per spec: (segment index, text length minus candidate length, position shift)."""
    segment, length_diff, shift = (F.col("place")[field] for field in range(3))
    candidate_length = F.length("text") - length_diff

    def get_boundary(index: Column) -> Column:
        return integer_divide(index * candidate_length, F.lit(max_edits + 1)).cast(
            "int"
        )

    substring = F.substr(
        "text",
        get_boundary(segment) + shift + 1,
        get_boundary(segment + 1) - get_boundary(segment),
    )
    exploded = texts.withColumn(
        "place", F.explode(F.lit([list(spec) for spec in specs]))
    )
    return exploded.select(
        *texts.columns,
        F.xxhash64(candidate_length, segment, substring).alias("signature"),
    )


def _own_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    return _segment_signatures(
        texts, max_edits, [(segment, 0, 0) for segment in range(max_edits + 1)]
    )


def _partner_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate probe signatures for the segments that a match of equal or shorter length could have.

    At least one unchanged segment has no more edits on either side than it has segments there, which bounds its shift.
    """
    edit_range = range(max_edits + 1)
    specs = [
        (segment, length_diff, shift)
        for segment in edit_range
        for length_diff in edit_range
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return _segment_signatures(texts, max_edits, specs)


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each way to delete up to `max_edits` characters. Deleting past the end is a no-op."""
    variants = texts.withColumns({"variant": F.col("text"), "cut": F.lit(1)})
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "cut", 1)
        )
    return variants.select(*texts.columns, F.xxhash64("variant").alias("signature"))


def _gram_bitmask(gram_size: int) -> Column:
    """Hash the text's character n-grams into a 64-bit mask. One edit clears at most `gram_size` bits."""

    def set_gram_bit(mask: Column, position: Column) -> Column:
        gram = F.substring("text", position, gram_size)
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(gram))
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.length("text") + 1), F.lit(0).cast("long"), set_gram_bit
    )


def _verify_candidate_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return pairs that share a signature and are within `max_edits`. N-gram bitmasks prune most candidates first."""

    def passes_filter(mask_col: str) -> Column:
        mask = F.col(mask_col)
        other_mask = F.col(f"other_{mask_col}")
        missing_bits = F.greatest(
            F.bit_count(mask), F.bit_count(other_mask)
        ) - F.bit_count(mask.bitwiseAND(other_mask))
        return missing_bits <= _GRAM_SIZES[mask_col] * max_edits

    # Prevent a broadcast: Spark's size estimate ignores that each text explodes into many signatures.
    renamed = right.withColumnsRenamed(
        {"text": "other"} | {name: f"other_{name}" for name in _GRAM_SIZES}
    ).hint("merge")
    is_candidate = (
        passes_filter("pair_bits")
        & passes_filter("letter_bits")
        & (F.col("text") != F.col("other"))
    )
    edit_distance = F.when(is_candidate, F.levenshtein("text", "other", max_edits))
    ordered_pair = [
        F.least("text", "other").alias("text_a"),
        F.greatest("text", "other").alias("text_b"),
    ]
    candidates = lookup(left, renamed, ["signature", *keys], "inner")
    return candidates.select(*keys, *ordered_pair, edit_distance.alias("edits")).filter(
        F.col("edits") > 0
    )


def similar_texts(
    df: DataFrame, keys: Sequence[str], column: str, max_edits: int
) -> DataFrame:
    """Find all pairs of distinct strings with the same `keys` that are at most `max_edits` code point edits apart.

    Returns one row per pair: the keys, `text_a`, `text_b` (with `text_a < text_b`) and the edit distance in `edits`.
    """

    def repartition_texts(texts: DataFrame) -> DataFrame:
        return texts.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "text"
        )

    join_keys = ["signature", *keys]
    distinct = df.select(*keys, F.col(column).alias("text")).distinct()
    texts = materialize(
        repartition_texts(distinct).withColumns(
            {name: _gram_bitmask(n) for name, n in _GRAM_SIZES.items()}
        )
    )
    segments = _own_segments(texts, max_edits)
    probes = _partner_segments(texts, max_edits)

    # A segment is hot when comparing a text with all texts that share it costs more than generating its variants.
    stats = segments.groupBy(*join_keys).agg(
        F.count("*").alias("size"), F.max(F.length("text")).alias("length")
    )
    hot_keys = materialize(
        stats.filter(F.col("size") > F.col("length") ** (max_edits + 0.5)).select(
            *join_keys
        )
    )
    if hot_keys.isEmpty():
        return _verify_candidate_pairs(probes, segments, keys, max_edits).distinct()

    segment_pairs = _verify_candidate_pairs(
        probes, lookup(segments, hot_keys, join_keys, "left_anti"), keys, max_edits
    )
    hot_texts = (
        lookup(probes, hot_keys, join_keys, "left_semi").drop("signature").distinct()
    )
    variants = _deletion_variants(repartition_texts(hot_texts), max_edits)
    return segment_pairs.unionByName(
        _verify_candidate_pairs(variants, variants, keys, max_edits)
    ).distinct()
