"""Exact substring deduplication across a corpus, using a sparse, distributed suffix sort.

A window is a substring of the minimum match length. Its anchor is its minimizer, the n-gram with the lowest hash, so
identical windows always have the same anchor at the same offset. A piece is a run of windows that share an anchor.

1. Count the anchors. A piece with a unique anchor cannot contain a duplicate, which prunes most of the corpus.
2. Extract the remaining pieces and shuffle them by anchor. Each task sorts its suffixes and compares adjacent ones.
3. Skewed anchors with too many pieces for one task are split first. Identical pieces are marked as duplicates and
   reduced to one representative, then the pieces are split into shorter runs with longer, and so rarer, anchors.

The result is exact. Hashes only determine which pieces are compared, and every match is verified byte for byte.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.steps import join_without_broadcast, map_rows, row_key, store
from wardhouse.llm.suffix_sort import longest_matches, sort_suffixes
from wardhouse.llm.words import distinct, reduce_windows, hash_ngrams, hash_words
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import with_group_aggregates

BUCKET_PIECES = 512
_BLOCK_PIECES = 4000
_SPLIT_WINDOWS = 16
_BYTE_HASHES = hash_words([bytes([byte]) for byte in range(256)])
_LOW_32_BITS_MASK = 2**32 - 1


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [max_ends[gaps], max_ends[-1:]]
    )


def _find_pieces(text: bytes, window_size: int) -> tuple:
    """Return the bucket, start, length and lead (the anchor's offset within the piece) of each piece of a text.

    Periodic text produces the same piece many times. Such pieces are deduplicated, and the last two elements of the
    result hold the starts and lengths of the merged spans covered by their occurrences.
    """
    if len(text) < window_size:
        return (None,) * 6
    anchor_bytes = math.ceil(window_size / 3)
    hashes = hash_ngrams(_BYTE_HASHES[np.frombuffer(text, np.uint8)], anchor_bytes)
    indexed_hashes = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = reduce_windows(
        indexed_hashes,
        window_size - anchor_bytes + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    starts = bounds[:-1]
    ends = bounds[1:] - 1 + window_size
    anchors = (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    buckets = hashes[anchors].view(np.int64)
    pieces = np.array([buckets, starts, ends - starts, anchors - starts])
    if len(distinct(buckets)) == len(buckets):
        return *pieces, None, None
    contents = [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    occurrences = Counter(contents)
    is_duplicate = np.array([occurrences[content] > 1 for content in contents])
    duplicate_starts, duplicate_ends = _merge_spans(
        starts[is_duplicate], ends[is_duplicate]
    )
    unique_indices = list(
        {content: index for index, content in enumerate(contents)}.values()
    )
    return (
        *pieces.take(unique_indices, axis=1),
        duplicate_starts,
        duplicate_ends - duplicate_starts,
    )


def _find_repeats_in_block(block: pa.Table, window_size: int) -> pa.Table:
    """Return the `start` and `length` of each piece's duplicated span, if any, for a block of complete buckets.

    A match starts where two pieces diverge to the left of their anchor. Sorting the reversed left contexts yields all
    such distances from the anchor (depths), so only the suffixes starting at those depths need to be sorted.
    """
    block = block.sort_by("bucket")
    data = b"".join(block["content"].to_pylist())
    buckets = np.unique(block["bucket"].to_numpy(), return_inverse=True)[1]
    lengths, anchor_offsets = (
        block[name].to_numpy().astype(np.int64) for name in ("length", "lead")
    )
    ends = np.cumsum(lengths)
    anchors = ends - lengths + anchor_offsets

    order, lcp = sort_suffixes(data[::-1], len(data) - anchors, anchor_offsets, buckets)
    depths = distinct((buckets * window_size + lcp)[lcp >= 0])
    first = np.searchsorted(
        depths, buckets * window_size + np.maximum(anchors + window_size - ends, 0)
    )
    counts = np.maximum(
        np.searchsorted(
            depths, buckets * window_size + longest_matches(order, lcp), "right"
        )
        - first,
        0,
    )
    depth_ids = np.arange(counts.sum()) + np.repeat(
        first + counts - np.cumsum(counts), counts
    )
    depth_order = np.argsort(depth_ids, kind="stable")
    depth_ids = depth_ids[depth_order]
    piece_ids = np.repeat(np.arange(len(counts)), counts)[depth_order]
    starts = anchors[piece_ids] - depths[depth_ids] % window_size
    match_lengths = longest_matches(
        *sort_suffixes(data, starts, ends[piece_ids] - starts, depth_ids)
    )

    # A piece is shorter than two windows, so all of its duplicated spans overlap.
    is_duplicate = match_lengths >= window_size
    low, high = ends.copy(), np.zeros_like(ends)
    np.minimum.at(low, piece_ids[is_duplicate], starts[is_duplicate])
    np.maximum.at(high, piece_ids[is_duplicate], (starts + match_lengths)[is_duplicate])
    text_offsets = block["start"].to_numpy() + low - (ends - lengths)
    spans = pa.table(
        {
            "key": block["key"],
            "start": text_offsets.astype(np.int32),
            "length": (high - low).astype(np.int32),
        }
    )
    return spans.filter(high > low)


def _filter_shared_buckets(pieces: DataFrame) -> DataFrame:
    bucket_size = F.count("*").alias("bucket_size")
    return with_group_aggregates(
        pieces,
        ["bucket"],
        bucket_size,
        spread_by="key",
        having=F.col("bucket_size") > 1,
    )


def _split_pieces(pieces: DataFrame, run_length: int, window_size: int) -> DataFrame:
    """Split pieces into runs of at most `run_length` windows, aligned to the anchor to co-locate identical windows.

    The new anchor is the substring shared by all windows of a full run.
    """
    lead, part = F.col("lead"), F.col("part")
    last_lead = lead + window_size - F.col("length")
    max_lead = F.least(lead, part * run_length + run_length - 1)
    min_lead = F.greatest(last_lead, part * run_length)
    parts = F.sequence(
        F.floor(last_lead / run_length).cast("int"),
        F.floor(lead / run_length).cast("int"),
    )
    anchor = F.substring(
        "content", lead - part * run_length + 1, window_size - run_length + 1
    )
    return pieces.withColumn("part", F.explode(parts)).select(
        "key",
        F.xxhash64("bucket", part, anchor).alias("bucket"),
        (F.col("start") + lead - max_lead).alias("start"),
        (max_lead - min_lead + window_size).alias("length"),
        (max_lead - part * run_length).alias("lead"),
        F.substring(
            "content", lead - max_lead + 1, max_lead - min_lead + window_size
        ).alias("content"),
    )


def _find_repeated_spans(
    pieces: DataFrame, window_size: int, bucket_pieces: int
) -> DataFrame:
    """Return spans that together cover all duplicated windows in the pieces."""
    is_oversized = F.col("bucket_size") > bucket_pieces
    location = F.struct("key", "start")
    sortable_dfs = [pieces.filter(~is_oversized)]
    span_dfs = []
    # In the final pass each piece is a single window, so exact matching leaves nothing to split or sort.
    for run_length in (min(_SPLIT_WINDOWS, window_size), 1, None):
        if (skewed_df := pieces.filter(is_oversized)).isEmpty():
            break
        aggregates = F.count("*").alias("copies"), F.min(location).alias("first_copy")
        counted_df = store(
            with_group_aggregates(skewed_df, ["content"], *aggregates, spread_by="key")
        )
        span_dfs.append(
            counted_df.filter("copies > 1").select("key", "start", "length")
        )
        if run_length:
            pieces = store(
                _filter_shared_buckets(
                    _split_pieces(
                        counted_df.filter(location == F.col("first_copy")),
                        run_length,
                        window_size,
                    )
                )
            )
            sortable_dfs.append(pieces.filter(~is_oversized))

    pieces = union_all(sortable_dfs)
    blocks = pieces.withColumn(
        "block", F.pmod(F.xxhash64("bucket"), pieces.count() // _BLOCK_PIECES + 1)
    )
    schema = pieces.select("key", "start", "length").schema
    return union_all(
        [
            blocks.groupBy("block").applyInArrow(
                lambda block: _find_repeats_in_block(block, window_size), schema
            ),
            *span_dfs,
        ]
    )


def _remove_spans(
    text: bytes, packed_spans: list[int] | None
) -> tuple[int, np.ndarray, np.ndarray, bytes]:
    sorted_spans = np.sort(np.array(packed_spans or [], np.int64))
    starts, ends = _merge_spans(
        sorted_spans >> 32, (sorted_spans >> 32) + (sorted_spans & _LOW_32_BITS_MASK)
    )
    retained_spans = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True
    )
    return (
        len(text),
        starts,
        ends,
        b"".join(text[start:end] for start, end in retained_spans),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Remove duplicate substrings, returning each document's id, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-long substring that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including the first. Spans are maximal half-open ranges
    [`start`, `end`). They may split a multibyte character, so `kept` is binary.

    Texts are never truncated. Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Ids may
    be null or duplicated; identical rows count as duplicates of each other. Other columns are ignored, and empty
    input produces empty output. `bucket_pieces` controls the work per task and does not affect the result.
    """
    text = F.coalesce(text_column, F.lit("")).cast("binary").alias("text")
    texts_df = docs.select(row_key(id_column, text_column).alias("key"), text)
    span_columns = ["start", "length", "lead", "echo_start", "echo_length"]
    output_schema = ", ".join(
        ["bucket array<long>", *[f"{name} array<int>" for name in span_columns]]
    )
    scanned_df = store(
        map_rows(
            texts_df,
            ["text"],
            lambda text: _find_pieces(text, min_bytes),
            output_schema,
        )
    )

    def explode_arrays(*names: str) -> DataFrame:
        return scanned_df.select("key", F.inline(F.arrays_zip(*names)))

    candidates_df = join_without_broadcast(
        texts_df,
        store(_filter_shared_buckets(explode_arrays("bucket", *span_columns[:3]))),
        "key",
        "inner",
    )
    pieces = store(
        candidates_df.withColumn(
            "content", F.substring("text", F.col("start") + 1, F.col("length"))
        ).drop("text")
    )
    intra_doc_spans = explode_arrays(*span_columns[3:]).toDF("key", "start", "length")
    spans = union_all(
        [_find_repeated_spans(pieces, min_bytes, bucket_pieces), intra_doc_spans]
    )
    packed_spans = F.collect_list(
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")
    ).alias("spans")
    joined_df = join_without_broadcast(
        texts_df, store(spans.groupBy("key").agg(packed_spans)), "key", "left"
    )
    deduped_df = map_rows(
        joined_df,
        ["text", "spans"],
        _remove_spans,
        "n_bytes long, start array<long>, end array<long>, kept binary",
    )
    return deduped_df.select(
        F.col("key.id").alias(id_column),
        "n_bytes",
        F.arrays_zip("start", "end").alias("spans"),
        "kept",
    )
