"""Test benchmark contamination detection against a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from wardhouse.llm import queries
from wardhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from wardhouse.operators.frames import create_local_df
from wardhouse.session import settings

BENCHMARK_WORDS = generate_text(1, 30).split()


def reference_tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(
            max(len(words := reference_tokenize(text)) - 12, bool(words))
        ):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(matched_id)
                        for matched_id in item_ids
                        if matched_id is not None
                    )
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_ids),
                len(hit_positions),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def make_benchmark_df(spark, items: list[tuple]):
    return create_local_df(spark, items, "item_id long, text string")


def test_edge_cases_match_brute_force_with_auto_broadcast_disabled(spark):
    passage = " ".join(BENCHMARK_WORDS)
    ngram = " ".join(BENCHMARK_WORDS[5:18])
    items = [
        (10, passage),
        (10, passage),
        (9, f"{ngram} and more"),
        (2, "Blue-Whale?"),
        (3, "Zebra"),
        (4, None),
    ]
    items += [(5, "?!"), (None, "no id here"), (6, "la " * 20)]
    texts = [
        None,
        "",
        passage.replace(" ", ",\n"),
        ngram,
        " ".join(BENCHMARK_WORDS[5:17]),
        "blue whale",
        "whale blue",
        "ZEBRA_x",
    ]
    texts += [
        f"{generate_text(2, 247)} {ngram}",
        f"{ngram} {generate_text(3, 248)}",
        f"{generate_text(4, 40_000)} {passage} x {ngram}",
    ]
    texts += [
        "la " * 12,
        "la " * 50,
        "there is no id here",
        " ".join(reversed(BENCHMARK_WORDS)),
        "zebraé",
    ]
    rows = [*enumerate(texts), (None, ngram), (3, ngram), (3, "clean")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = find_contamination(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, items),
            ContaminationRule(),
        )
        assert_rows_equal(
            result_df.drop("spans"), brute_force_contamination(rows, items)
        )


def test_sample_corpus_matches_brute_force(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    docs = read_sample_rows(sf_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, ids, n_hit, contaminated in brute_force_contamination(
            docs, read_sample_rows(sf_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, str(sf_dir)), expected)


def test_partial_containment_drops_ngram_with_any_single_word_changed(spark):
    one_edit_rows = [
        (n, " ".join([*BENCHMARK_WORDS[:n], "other", *BENCHMARK_WORDS[n + 1 : 13]]))
        for n in range(13)
    ]
    two_edit_row = (
        13,
        " ".join(
            [
                *BENCHMARK_WORDS[:3],
                "other",
                *BENCHMARK_WORDS[4:8],
                "other",
                *BENCHMARK_WORDS[9:13],
            ]
        ),
    )
    docs = make_documents_df(spark, [*one_edit_rows, two_edit_row, (0, None)])
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(BENCHMARK_WORDS[:13]))])
    clean_df = drop_contaminated(
        docs, benchmark_df, ContaminationRule(containment_pct=70)
    )
    assert_rows_equal(clean_df.select("doc_id", "text"), [two_edit_row, (0, None)])
    assert_conflicting_columns_preserved(clean_df)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]),
        make_benchmark_df(spark, []),
        ContaminationRule(),
    )
    assert_rows_equal(result_df, [(1, 2, [], [], 0, False)])
