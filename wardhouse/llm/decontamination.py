"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each benchmark item is split into sliding windows, each represented as a set of word shingles with offsets. Any
document span that meets the overlap threshold must contain one of the window's rarest shingles, so only those are
joined (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Length and positional filters
prune the candidates, and the rest are verified against the actual words.

The corpus is scanned once and never shuffled. A fixed-size bitmap prefilters shingles to those that may be in the
benchmark. A very large benchmark raises the false positive rate, which increases runtime but does not affect results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import let
from wardhouse.llm.steps import (
    join_without_broadcast,
    map_rows,
    pack_columns,
    row_key,
    store,
    unpack_columns,
)
from wardhouse.llm.words import hash_ngrams, hash_words, split_at_punctuation
from wardhouse.operators.joins import Salt, lookup

_BITMAP_CELLS = 2**22


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matched windows cover at least `covered_pct` percent of its words.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. It matches a
    span of the same length that contains at least `containment_pct` percent of its shingles at the same offsets.
    Values below 100 also detect reworded items.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_pct: int = 100
    covered_pct: int = 5


class _ShingleBitmap:
    """Single-hash Bloom filter over the benchmark's shingles. Uses at most 32 MiB regardless of benchmark size."""

    def __init__(self, tokens: DataFrame) -> None:
        cell = (
            F.pmod(F.shiftrightunsigned("token", 6), _BITMAP_CELLS)
            .cast("int")
            .alias("cell")
        )
        masks = (
            tokens.groupBy(cell)
            .agg(F.expr("bit_or(shiftleft(1L, int(token & 63)))").alias("bits"))
            .toArrow()
        )
        self._filled = masks["cell"].to_numpy()
        self._bits = masks["bits"].to_numpy().view(np.uint64)

    @cached_property
    def _cells(self) -> np.ndarray:
        cells = np.zeros(_BITMAP_CELLS, np.uint64)
        cells[self._filled] = self._bits
        return cells

    def positions_in(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens that may be in the benchmark."""
        return np.flatnonzero(
            self._cells[(tokens >> 6) & (_BITMAP_CELLS - 1)] >> (tokens & 63) & 1
        )


def _build_window_tokens(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return one row per item, distinct `window` and `offset`, with the hashed `width`-word shingle as `token`."""

    def hash_shingles(text: bytes | None) -> tuple[bytes, int, int, np.ndarray]:
        words = split_at_punctuation(text)
        window_size = min(rule.window_words, len(words))
        width = min(rule.shingle_words, window_size)
        return (
            b" ".join(words),
            width,
            window_size - width + 1,
            hash_ngrams(hash_words(words), width).view(np.int64),
        )

    start = F.col("start")
    width = F.col("width")
    n_shingles = F.col("n_shingles")
    return (
        map_rows(
            items,
            ["text"],
            hash_shingles,
            "words binary, width int, n_shingles int, tokens array<long>",
        )
        .filter(width > 0)
        .withColumn("words", F.split(F.col("words").cast("string"), " "))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("tokens") - n_shingles + 1))
        )
        .select(
            "item_id",
            F.slice("words", start, n_shingles + width - 1).alias("window"),
            width,
            n_shingles,
            F.ceil(n_shingles * rule.containment_pct / 100).alias("needed"),
            F.slice("tokens", start, n_shingles).alias("tokens"),
        )
        .distinct()
        .select("*", F.posexplode("tokens").alias("offset", "token"))
        .drop("tokens")
    )


def _make_scanner(
    windows: DataFrame, rule: ContaminationRule
) -> Callable[[bytes | None], tuple]:
    """Build a function that returns a text's word count, an excerpt, and the shingles that pass the bitmap filter.

    Each shingle has its position and the number of other hits before and after it that could share a window with it.
    The excerpt keeps the words of these shingles at their original positions and blanks all other words.
    """
    bitmap = _ShingleBitmap(windows)
    widths = [width for (width,) in windows.select("width").distinct().collect()]

    def scan(text: bytes | None) -> tuple:
        words = split_at_punctuation(text)
        hashes = hash_words(words)
        excerpt = [b""] * len(words)
        hits = []
        for width in widths:
            tokens = hash_ngrams(hashes, width)
            if len(positions := bitmap.positions_in(tokens)):
                max_distance = rule.window_words - width
                rank = np.arange(len(positions))
                hits_before = rank - np.searchsorted(
                    positions, positions - max_distance
                )
                hits_after = (
                    np.searchsorted(positions, positions + max_distance, "right")
                    - 1
                    - rank
                )
                hits.append(
                    [
                        tokens[positions].view(np.int64),
                        positions,
                        hits_before,
                        hits_after,
                    ]
                )
                for position in positions.tolist():
                    excerpt[position : position + width] = words[
                        position : position + width
                    ]
        return (
            (len(words), b" ".join(excerpt), *np.hstack(hits))
            if hits
            else (len(words), *[None] * 5)
        )

    return scan


def _select_prefix_tokens(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's prefix: the fewest tokens, rarest in the corpus first, such that any match contains one."""
    with_frequency = lookup(
        windows,
        shingles.groupBy("token").agg(F.count("*").alias("frequency")),
        ["token"],
    )
    by_rarity = Window.partitionBy("item_id", "window").orderBy(
        F.asc_nulls_first("frequency"), "token", "offset"
    )
    ranked = with_frequency.withColumn("rarity", F.row_number().over(by_rarity))
    return ranked.filter("rarity <= n_shingles - needed + 1 AND frequency > 0").drop(
        "rarity", "frequency"
    )


def _find_candidates(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect `candidates` for each document that has any. A candidate is a window and its `start` word position."""
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    max_overlap = (
        F.least("before", "offset")
        + 1
        + F.least("after", F.col("n_shingles") - 1 - F.col("offset"))
    )
    prefix_matches = lookup(shingles, prefixes, ["token"], "inner", salt=Salt("key"))
    candidate = F.struct(
        start.alias("start"), "item_id", "window", "width", "n_shingles", "needed"
    )
    filtered = prefix_matches.filter(in_bounds & (max_overlap >= F.col("needed")))
    return filtered.groupBy("key").agg(F.collect_list(candidate).alias("candidates"))


def _verify_candidates(candidates: Column, words: Column) -> Column:
    """Keep the candidates that meet the overlap threshold when shingles are compared word for word."""

    def meets_threshold(candidate: Column) -> Column:
        def shingle_matches(pos: Column) -> Column:
            doc_shingle = F.slice(
                words, (candidate["start"] + pos).cast("int"), candidate["width"]
            )
            return doc_shingle == F.slice(candidate["window"], pos, candidate["width"])

        return (
            F.size(
                F.filter(F.sequence(F.lit(1), candidate["n_shingles"]), shingle_matches)
            )
            >= candidate["needed"]
        )

    return F.filter(candidates, meets_threshold)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the spans, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        covered = acc["covered"] + max_end - F.greatest(acc["reached"], span["start"])
        return F.struct(covered.alias("covered"), max_end.alias("reached"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("covered"), zero.alias("reached")), merge_span
    )["covered"]


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    windows = store(_build_window_tokens(items, rule))
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        F.col(text_column).cast("binary").alias("text"),
    )
    array_columns = ["token", "position", "before", "after"]
    output_schema = ", ".join(
        [
            "n_words long",
            "excerpt binary",
            *[f"{name} array<long>" for name in array_columns],
        ]
    )
    scanned = store(
        map_rows(texts, ["text"], _make_scanner(windows, rule), output_schema)
    )
    shingles = scanned.select("key", "n_words", F.inline(F.arrays_zip(*array_columns)))
    candidates = _find_candidates(
        shingles, store(_select_prefix_tokens(windows, shingles))
    )

    def to_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            (match["start"] + F.size(match["window"])).alias("end"),
        )

    excerpt = F.split(F.col("excerpt").cast("string"), " ")
    verified = F.when(
        F.isnotnull("candidates"),
        let(excerpt, lambda words: _verify_candidates(F.col("candidates"), words)),
    )
    n_hit = F.col("n_hit")
    return (
        join_without_broadcast(scanned.drop(*array_columns), candidates, "key", "left")
        .select("key", "n_words", verified.otherwise(F.array()).alias("found"))
        .select(
            "key",
            "n_words",
            F.sort_array(F.array_distinct(F.array_compact("found.item_id"))).alias(
                "item_ids"
            ),
            F.sort_array(F.transform("found", to_span)).alias("spans"),
        )
        .withColumn("n_hit", _count_covered_words(F.col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.covered_pct * F.col("n_words")),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_words`, matched `item_ids`, `spans`, `n_hit` and `contaminated`.

    `benchmark` must have the columns `item_id` and `text`. Item ids are returned as sorted strings. Spans are
    zero-based, half-open ranges of word positions, and `n_hit` is the number of words covered by any span.

    Texts are never truncated. Documents with null text or no words are clean, and such items match nothing. An item
    with a null id counts toward `n_hit` but is omitted from `item_ids`, and duplicate items are listed once. Each
    document row is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored. Empty
    input gives an empty result, and an empty benchmark leaves all documents clean.
    """
    results = _compute_contamination(docs, benchmark, rule, id_column, text_column)
    return results.select(F.col("key.id").alias(id_column), *results.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    results = _compute_contamination(docs, benchmark, rule, id_column, text_column)
    contaminated = store(results.select("key", "contaminated")).filter("contaminated")
    return unpack_columns(
        join_without_broadcast(
            pack_columns(docs, key=row_key(id_column, text_column)),
            contaminated,
            "key",
            "left_anti",
        )
    )
