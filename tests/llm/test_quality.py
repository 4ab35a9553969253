"""Tests for quality metrics against a Python reference, rules on synthetic low-quality text, and rule ordering."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from wardhouse.llm import quality, queries
from wardhouse.llm.quality import (
    PROSE_RULES,
    TOO_SHORT,
    Rule,
    order_rules_by_efficiency,
    drop_low_quality,
    evaluate_quality,
)

REPORT_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "😀 é <#>\x0b|",
    ]
    texts += [
        "x\nx\n\n\n x\nx\r\nx\n \n ",
        generate_text(1, 30_000) + " " + generate_text(1, 9),
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    evaluated_df = evaluate_quality(
        make_documents_df(spark, rows), [TOO_SHORT], report=REPORT_METRICS
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", *REPORT_METRICS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert_no_python_udfs(evaluated_df)


def test_drops_low_quality_text_and_keeps_prose_at_thresholds(spark):
    text = generate_text(1, 100)
    clean = [
        generate_text(2, 50),
        f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}",
    ]
    low_quality = [
        None,
        generate_text(2, 49),
        f"{generate_text(3, 26)} {generate_text(4, 50)} {generate_text(3, 26)}",
        text.upper(),
        text.replace(" ", " | "),
    ]
    low_quality += [
        text + "\nhome" * 5,
        " ".join(map(str, range(100))),
        " ".join(word * 6 for word in text.split()),
    ]
    filtered_df = drop_low_quality(
        make_documents_df(spark, enumerate(clean + low_quality)), PROSE_RULES
    )
    assert_rows_equal(filtered_df.select("text"), [(text,) for text in clean])
    assert_conflicting_columns_preserved(filtered_df)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    # The second rule rejects only what the first does, and the third rejects the most but costs far more.
    outcome_counts = Counter(
        {
            (True, True, True, False): 30,
            (False, False, True, False): 40,
            (False, False, False, True): 5,
        }
    )
    assert order_rules_by_efficiency("abcd", [1, 2, 50, 1], outcome_counts) == [
        "a",
        "d",
        "c",
        "b",
    ]
    assert order_rules_by_efficiency("abc", [3, 1, 2], Counter()) == ["b", "c", "a"]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    monkeypatch.setattr(quality, "order_rules", lambda docs, rules, **_: rules)
    raising_rule = Rule(
        "trap",
        ("n_chars",),
        lambda chars: F.when(chars < 9, F.raise_error("reached")).otherwise(chars < 0),
    )
    filtered_df = drop_low_quality(
        make_documents_df(spark, [(1, "short"), (2, generate_text(1, 60))]),
        [TOO_SHORT, raising_rule],
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(2,)])


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = queries.quality_verdicts(spark, str(data_dir)).toArrow()
    expected_metrics = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        result.drop_columns("kept"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics],
    )
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    outcomes = to_tuples(result.select(["doc_id", "base_failed", "kept"]))
    assert not any(failed and kept for _, failed, kept in outcomes)
    label_matches = [
        kept == labels[doc_id]
        for doc_id, failed, kept in outcomes
        if doc_id in labels and not failed
    ]
    assert sum(label_matches) / len(label_matches) > 0.98
