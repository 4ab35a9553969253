"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import to_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from wardhouse.operators.frames import create_local_df

BENCHMARK_TEXT = generate_text(0, 20)


def write_input_tables(spark, data_dir: Path, rows: list[tuple]) -> list[str]:
    docs = make_documents_df(spark, rows).withColumns(
        {"size": F.lit("own"), "copies": F.lit("own")}
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_local_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs.columns


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100), "a" if n <= 30 else None) for n in range(1, 61)
    ]
    rows_to_drop = [
        (100, None),
        (101, ""),
        (102, generate_text(102, 20_000).upper()),
        (103, replace_random_words(generate_text(1, 100), 0, 1)),
    ]
    rows_to_drop += [
        (104, f"{generate_text(104, 80)} {BENCHMARK_TEXT}"),
        (None, f"{BENCHMARK_TEXT} {generate_text(105, 80)}"),
        clean_rows[0],
    ]
    columns = write_input_tables(spark, tmp_path, clean_rows + rows_to_drop)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")])
    mixed_df = spark.read.parquet(str(tmp_path / "shards"))

    assert mixed_df.columns == [*columns, "slot", "shard"]
    assert_conflicting_columns_preserved(mixed_df)
    assert set(to_tuples(mixed_df.select("size", "copies"))) == {("own", "own")}
    output_rows = to_tuples(mixed_df.select("doc_id", "text", "source"))
    assert set(output_rows) <= set(clean_rows)
    assert Counter(source for _, _, source in output_rows) == {"a": 20, None: 40}
    assert len(set(to_tuples(mixed_df.select("shard", "slot")))) == len(output_rows)


def test_empty_input_returns_empty_output_with_expected_columns(spark, tmp_path):
    columns = write_input_tables(spark, tmp_path, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [*columns, "shard", "slot"]
