"""Test source targets against a reference iterative redistribution, and check that the mix meets them."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
)
from wardhouse.llm import queries
from wardhouse.llm.mixing import MixConfig, cycle_weights, mix_sources, repeat_rows
from wardhouse.llm.words import count_words
from wardhouse.operators.frames import create_local_df


def reference_source_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        over_cap = {
            name: 3.0 * sizes[name]
            for name in names
            if scale * weights[name] > 3 * sizes[name]
        }
        if over_cap.keys() <= capped.keys():
            return {name: scale * weights[name] for name in names} | capped
        capped |= over_cap


def assert_meets_targets(mixed_df: DataFrame) -> dict:
    by_source = defaultdict(list)
    for row in mixed_df.toArrow().to_pylist():
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert sum(row["size"] * row["rate"] for row in rows) == pytest.approx(
            target, rel=2e-6
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= min(3, math.ceil(row["rate"]))
            for row in rows
        )
    return by_source


def test_sample_corpus_meets_targets_with_length_biased_rates(spark, sample_data):
    mixed_df = queries.source_mix(spark, str(sample_data / "sf0.01"))
    assert_no_python_udfs(mixed_df)
    for rows in assert_meets_targets(mixed_df).values():
        log_rates_per_word = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if 1e-300 < row["rate"] < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )
        assert all(row["taken"] == row["size"] * row["copies"] for row in rows)


def test_mixing_is_deterministic_for_edge_case_rows(spark):
    rows = [(n, "w " * (1 + n % 37), "Hot") for n in range(600)] + [
        (600 + n, "w " * 20, None) for n in range(300)
    ]
    rows += [
        (1000, "w " * 40_000, "long"),
        (1001, "w", "tiny"),
        (1002, None, "void"),
        (1003, "", "é"),
    ]
    rows += [(None, "w w", "Hot"), (1, "w w", "Hot"), (1004, "w " * 9000, "é")]

    def mix(docs: DataFrame) -> DataFrame:
        return mix_sources(
            docs, cycle_weights(docs, 3), count_words("text"), MixConfig()
        )

    mixed_df = mix(make_documents_df(spark, rows))
    by_source = assert_meets_targets(mixed_df)
    assert [row["copies"] for row in by_source["tiny"] + by_source["void"]] == [3, 0]
    assert_rows_equal(
        mix(make_documents_df(spark, rows[::-1])).select("doc_id", "copies"),
        mixed_df.select("doc_id", "copies"),
    )
    assert repeat_rows(mixed_df).count() == sum(
        row["copies"] for rows in by_source.values() for row in rows
    )
    assert_conflicting_columns_preserved(mixed_df)


def test_zero_length_bias_gives_one_rate_per_source_and_unweighted_sources_are_dropped(
    spark,
):
    docs = make_documents_df(spark, [(n, None, "abc"[n % 3]) for n in range(90)])
    weights_df = create_local_df(
        spark, [("a", 1.0), ("b", 4.0), ("absent", 9.0)], "source string, weight double"
    )
    mixed_df = mix_sources(
        docs,
        weights_df,
        F.floor(F.col("doc_id") / 3) + 1,
        MixConfig(budget=0.5, length_bias=0),
    )
    assert_rows_equal(
        mixed_df.select("source", F.round("rate", 5)).distinct(),
        [("a", 0.3), ("b", 1.2), ("c", 0.0)],
    )
