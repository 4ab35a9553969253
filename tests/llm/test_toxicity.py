"""Tests for toxicity scores against held-out labels, and for the compact model against two full language models."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.comparison import to_tuples
from tests.llm.corpus import make_documents_df, generate_text, read_sample_rows
from wardhouse.llm import queries
from wardhouse.llm.toxicity import (
    Discounts,
    count_bigrams,
    estimate_models,
    score_toxicity,
    train_toxicity,
)
from wardhouse.operators.frames import create_local_df

VOCABULARY = generate_text(1, 40).split()


def generate_utterance(seed: int, toxic: bool) -> str:
    """Generate synthetic text, using `grr` and `bah` as placeholder insults when `toxic` is set."""
    rng = random.Random(seed)
    return " ".join(
        [
            *rng.choices(VOCABULARY, k=30),
            *["you", "grr", "bah"] * toxic,
            *rng.choices(VOCABULARY, k=9),
        ]
    )


def reference_bigrams(text: str) -> set[tuple[str, str]]:
    return set(zip(["", *text.split()], text.split(), strict=False))


def compute_discounted_mass(
    counts: list[Counter], totals: list[int], discounts: Discounts
) -> list[Counter]:
    def compute_discount(label: int, key: object) -> float:
        other_rate = (counts[1 - label][key] + discounts.fixed) / totals[1 - label]
        return discounts.fixed + discounts.lopsidedness * other_rate * totals[label]

    return [
        Counter(
            {
                key: min(n, compute_discount(label, key))
                for key, n in counts[label].items()
            }
        )
        for label in (0, 1)
    ]


def sum_counts_by(counts: Counter, position: int) -> Counter:
    sums = Counter()
    for bigram, n in counts.items():
        sums[bigram[position]] += n
    return sums


def test_margins_match_normalized_reference_models(spark):
    examples = [(generate_utterance(n, n % 4 == 0), n % 4 == 0) for n in range(80)]
    discounts = Discounts()
    bigram_counts = [
        Counter(
            bigram
            for text, toxic in examples
            if toxic == label
            for bigram in reference_bigrams(text)
        )
        for label in (0, 1)
    ]
    class_sizes = [counts.total() for counts in bigram_counts]
    bigram_discounts = compute_discounted_mass(bigram_counts, class_sizes, discounts)
    unigram_mass = [sum_counts_by(mass, 1) for mass in bigram_discounts]
    unigram_discounts = compute_discounted_mass(unigram_mass, class_sizes, discounts)
    shared_mass = unigram_discounts[0] + unigram_discounts[1]

    def compute_probability(label: int, context: str, word: str) -> float:
        pooled_mass = (
            unigram_discounts[label].total() * shared_mass[word] / shared_mass.total()
        )
        unigram_prob = (
            unigram_mass[label][word] - unigram_discounts[label][word] + pooled_mass
        ) / unigram_mass[label].total()
        discounted_count = (
            bigram_counts[label][context, word] - bigram_discounts[label][context, word]
        )
        context_count = sum_counts_by(bigram_counts[label], 0)[context]
        return (
            (
                discounted_count
                + sum_counts_by(bigram_discounts[label], 0)[context] * unigram_prob
            )
            / context_count
            if context_count
            else unigram_prob
        )

    for label in (0, 1):
        for context in ("", "you", VOCABULARY[0]):
            assert sum(
                compute_probability(label, context, word) for word in shared_mass
            ) == pytest.approx(1)
    rows = [(text.encode(), toxic) for text, toxic in examples]
    model = estimate_models(
        count_bigrams(create_local_df(spark, rows, "text binary, is_toxic boolean")),
        discounts,
    )
    for text in (
        generate_utterance(100, True),
        generate_utterance(101, False),
        "grr you bah",
    ):
        log_ratios = [
            math.log(compute_probability(1, *bigram) / compute_probability(0, *bigram))
            for bigram in reference_bigrams(text)
        ]
        assert model.margin(text.encode()) == pytest.approx(
            sum(log_ratios) / len(log_ratios)
        )


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_data):
    labels = dict(read_sample_rows(sample_data / "sf0.1", "labels", "doc_id", "toxic"))
    scores = to_tuples(queries.toxicity_scores(spark, str(sample_data / "sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted, _ in scores
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_edge_case_rows_are_scored_by_text_only(spark):
    rows = [(n, generate_utterance(n, n % 4 == 0)) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    edge_cases = [
        (None, generate_utterance(500, True).upper()),
        (300, None),
        (301, ""),
        (301, ""),
        (302, generate_text(2, 50_000)),
    ]
    labels_df = create_local_df(spark, labels, "doc_id long, toxic int")
    model = train_toxicity(make_documents_df(spark, rows + edge_cases), labels_df)
    scores = to_tuples(score_toxicity(make_documents_df(spark, edge_cases), model))
    assert len(scores) == len(edge_cases)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id is None)
        for doc_id, _, score in scores
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents_df(spark, [(1, generate_utterance(1, True))])
    model = train_toxicity(
        docs_df, create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(docs_df, model).first()["score"] < 0.5
