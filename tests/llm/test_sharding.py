"""Tests for weighted shard distribution, assignment stability and slot numbering."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_sample_rows,
)
from wardhouse.llm import queries
from wardhouse.llm.sharding import assign_shards, shard_for_key, write_shards


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_follows_weights_and_keys_move_only_to_or_from_changed_shard(
    spark,
):
    layouts = [(1, 2, 0, 5), (1, 2, 0, 5, 2), (1, 0, 0, 5)]
    shards = to_tuples(
        spark.range(20_000).select(
            *[shard_for_key("id", weights).alias(str(weights)) for weights in layouts]
        )
    )
    for layout_index, weights in enumerate(layouts):
        fractions = [
            sum(row[layout_index] == shard for row in shards) / len(shards)
            for shard in range(len(weights))
        ]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    assert all(
        after_add in (original, 4) and (after_remove == original or original == 1)
        for original, after_add, after_remove in shards
    )
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", [0, 0])


def test_document_shards_on_sample_corpus(spark, sample_data):
    documents = read_sample_rows(sample_data / "sf0.01", "documents", "doc_id", "text")
    result = queries.document_shards(spark, str(sample_data / "sf0.01")).toArrow()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in documents
    ]
    assert_rows_equal(result.select(["doc_id", "size", "text_crc32", "law"]), expected)
    assert_contiguous_slots(to_tuples(result.select(["shard", "slot"])))
    assert {
        new_shard
        for shard, new_shard in to_tuples(result.select(["shard", "grown_shard"]))
        if new_shard != shard
    } == {16}


def test_edge_case_rows_are_assigned_deterministically_and_written_in_slot_order(
    spark, tmp_path
):
    rows = [(n, "x") for n in range(50)] + [
        (1, "x"),
        (1, "y"),
        (None, None),
        (None, ""),
        (60, "z" * 2_000_000),
    ]
    sharded_df = assign_shards(make_documents_df(spark, rows), [1, 1, 1])
    assert_rows_equal(
        assign_shards(make_documents_df(spark, rows[::-1]), [1, 1, 1]), sharded_df
    )
    assert_conflicting_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_slots = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"]
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert all(slots.to_pylist() == list(range(len(slots))) for slots in written_slots)
    assert sum(map(len, written_slots)) == len(rows)


def test_records_with_same_key_get_same_shard(spark):
    sharded_df = assign_shards(
        make_documents_df(spark, [(n, "", "ab"[n % 2]) for n in range(40)]),
        [1] * 8,
        key_column="source",
    )
    assert sharded_df.select("source", "shard").distinct().count() == 2
