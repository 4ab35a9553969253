"""Tests for repeated substring removal against brute force, and for suffix sorting against Python's sort."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from wardhouse.llm import queries
from wardhouse.llm.repeats import remove_repeats
from wardhouse.llm.suffix_sort import BASES, sort_suffixes


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = b"x" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    b
                    for b, is_repeated in zip(text, repeat_mask, strict=True)
                    if not is_repeated
                ),
            )
        )
    return results


@pytest.mark.parametrize("bucket_pieces", [512, 3])
def test_edge_cases_match_brute_force_with_and_without_bucket_splitting(
    spark, bucket_pieces
):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 200).replace("é", "e")
    texts = [
        f"{generate_text(10 + n, n)} {passage[n % 7 :]} {generate_text(50 + n, 30 - n)}"
        for n in range(30)
    ]
    texts += [
        replace_random_words(generate_text(3, 150), seed, edits=2) for seed in range(12)
    ]
    texts += [
        f"<{ascii_text[:200]}>",
        f"[{ascii_text[:200]}]",
        f"<{ascii_text[300:499]}>",
        f"[{ascii_text[300:499]}]",
    ]
    texts += [
        ascii_text[600:750],
        ascii_text[750:900],
        ascii_text[600:900],
        None,
        "",
        "a" * 200,
        "b" * 201,
        "ab" * 5000 + "c",
    ]
    texts += [
        f"{generate_text(4, 60)}|{generate_text(5, 30_000)}|{generate_text(4, 60)}",
        "x" + "é" * 100 + "è",
        "y" + "é" * 100 + "ê",
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (0, generate_text(6, 80)),
        (99, generate_text(7, 80)),
        (99, generate_text(7, 80)),
    ]
    assert_rows_equal(
        remove_repeats(
            make_documents_df(spark, rows), 200, bucket_pieces=bucket_pieces
        ),
        brute_force_remove_repeats(rows, 200),
    )


def test_random_two_letter_text_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("ab", (3, 1), k=rng.randrange(400)))) for n in range(60)
    ]
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows), 24, bucket_pieces=40),
        brute_force_remove_repeats(rows, 24),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, []), 200).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_data):
    rows = read_sample_rows(sample_data / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            sum(span["end"] - span["start"] for span in spans),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(rows, 200)
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, str(sample_data / "sf0.001")), expected
    )


def test_suffix_sort_matches_python_despite_hash_collisions():
    data = bytes(random.Random(1).choices(b"\0ab", k=300))
    starts = np.arange(300)
    groups = np.repeat([0, 1, 5], [1, 99, 200])
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    order, lcp_lengths = sort_suffixes(data, starts, 300 - starts, groups, [1, *BASES])
    assert order.tolist() == sorted(
        range(300), key=lambda start: (groups[start], data[start:])
    )
    for rank in set(range(300)) - {0, 1, 100}:
        assert lcp_lengths[rank] == len(
            os.path.commonprefix([data[order[rank - 1] :], data[order[rank] :]])
        )
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, 300 - starts, groups, [1])
