"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from wardhouse.llm import near_duplicates, queries
from wardhouse.llm.components import find_star_components
from wardhouse.llm.minhash import MinHasher
from wardhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wardhouse.operators.frames import create_local_df


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(
            [row for row in doc_shingles if row[0] is not None and row[1]], 2
        )
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_connected_components(edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in doc_shingles
    ]


def make_edge_case_rows() -> list[tuple]:
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 120)
    long_text = generate_text(3, 30_000)
    sliding_words = generate_text(4, 400).split()
    boundary_words = generate_text(5, 104).split()
    texts = [
        *[replace_random_words(base_text, seed, edits=seed % 4) for seed in range(60)],
        *[
            f"{shared_prefix} {generate_text(100 + seed, 4 + seed)}"
            for seed in range(40)
        ],
        *[" ".join(sliding_words[start : start + 150]) for start in range(0, 250, 9)],
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
        long_text,
        replace_random_words(long_text, 0, edits=50),
        *[
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\x0bTWO",
            "one two three",
            "É",
            "é",
            "a b",
            "a b",
            "ha " * 40,
        ],
        "ha " * 7,
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (None, base_text),
        (None, None),
        (900, generate_text(6, 30)),
        (900, generate_text(6, 30)),
        (901, generate_text(6, 30)),
        (901, base_text),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(("threshold_pct", "block_documents"), [(80, 256), (85, 6)])
def test_groups_match_brute_force_with_and_without_oversized_buckets(
    spark, threshold_pct, block_documents
):
    rows = make_edge_case_rows()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows),
        MinHasher(threshold_pct),
        block_documents=block_documents,
    )
    assert_rows_equal(result_df, brute_force_duplicate_groups(rows, threshold_pct))


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record how many texts each `_link_within` call sends to the comparison tasks."""
    original_link_within = near_duplicates._link_within
    counts = []

    def link_within_spy(members, keys, content, compare):
        counts.append(members.count() if content == "text" else 0)
        return original_link_within(members, keys, content, compare)

    monkeypatch.setattr(near_duplicates, "_link_within", link_within_spy)
    return counts


def test_large_group_near_threshold_avoids_pairwise_comparison(spark, texts_sent):
    rows = [
        (seed, replace_random_words(generate_text(1, 300), seed, edits=seed % 9))
        for seed in range(400)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHasher(85), block_documents=10
    )
    assert_rows_equal(result_df, brute_force_duplicate_groups(rows, 85))
    assert sum(texts_sent) < 3 * len(rows)


def make_near_threshold_clusters(n_clusters: int, cluster_size: int) -> list[tuple]:
    base_texts = [
        replace_random_words(generate_text(1, 300), 1000 + i, edits=4)
        for i in range(n_clusters)
    ]
    return [
        (
            n,
            replace_random_words(
                base_texts[n % n_clusters], n, edits=int(n >= n_clusters)
            ),
        )
        for n in range(n_clusters * cluster_size)
    ]


def test_large_clusters_just_below_threshold_avoid_cross_cluster_comparison(
    spark, texts_sent
):
    rows = make_near_threshold_clusters(3, 150)
    expected = brute_force_duplicate_groups(rows, 85)
    assert {component for _, _, component in expected} == {0, 1, 2}
    assert_rows_equal(
        find_near_duplicates(
            make_documents_df(spark, rows), MinHasher(85), block_documents=10
        ),
        expected,
    )
    assert sum(texts_sent) < 3 * len(rows)


def test_bridging_document_or_duplicate_id_merges_large_clusters(spark):
    rows = make_near_threshold_clusters(4, 40)
    bridge_text = " ".join(rows[0][1].split()[:150] + rows[1][1].split()[150:])
    rows += [
        (900, bridge_text),
        (901, replace_random_words(rows[2][1], 901, edits=1)),
        (901, replace_random_words(rows[3][1], 902, edits=1)),
    ]
    expected = brute_force_duplicate_groups(rows, 85)
    assert {component for _, _, component in expected} == {0, 2}
    assert_rows_equal(
        find_near_duplicates(
            make_documents_df(spark, rows), MinHasher(85), block_documents=10
        ),
        expected,
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    expected = brute_force_duplicate_groups(
        read_sample_rows(sample_data / "sf0.01", "documents", "doc_id", "text"), 85
    )
    result_df = queries.near_duplicate_groups(spark, str(sample_data / "sf0.01"))
    assert_rows_equal(result_df, [(*row, row[0] == row[2]) for row in expected])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, replace_random_words(text, 0, 1)),
        (2, replace_random_words(text, 0, 1)),
        (4, None),
        (None, text),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), MinHasher())
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (4,), (None,), (None,)])
    assert_conflicting_columns_preserved(deduplicated_df)


def test_finds_connected_components_for_long_chain_and_high_degree_node(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        *[(2500, leaf) for leaf in range(2000, 2300)],
        (5000, 5000),
    ]
    result_df = find_star_components(
        create_local_df(spark, [*edges, (None, 1)], "a long, b long")
    )
    assert_rows_equal(
        result_df,
        [
            (node, root)
            for node, root in reference_connected_components(edges).items()
            if node != root
        ],
    )


def test_signature_filter_accepts_near_duplicates_and_rejects_partial_overlap():
    hasher = MinHasher(85)
    text = generate_text(1, 400)
    signatures = [
        hasher.sketch(replace_random_words(text, 0, edits).encode())[2]
        for edits in (0, 6, 30)
    ]
    assert hasher.compare_signatures(signatures)[0].tolist() == [True, True, False]
    assert (1 - 0.85**hasher.band_rows) ** hasher.bands <= 1e-6
