"""Tests for every corpus query on empty tables and on tables containing only nulls."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import to_tuples
from wardhouse.llm import queries

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected values after the id column for an all-null input row. Trailing columns with no fixed value are omitted.
EXPECTED_FOR_NULL_INPUT = {
    queries.near_duplicate_groups: (0, None, True),
    queries.source_mix: (0, 0, 0.0, 0),
    queries.benchmark_contamination: (0, 0, 0, EMPTY_SHA256, False),
    queries.document_shards: (1, 0, "key"),
    queries.archived_pages: (0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", "response", None),
    queries.documents_with_surrogates: (None, 0, ""),
    queries.repeated_passages: (0, 0, 0, EMPTY_SHA256),
    queries.toxicity_scores: (),
    queries.main_texts: (None, "", 0),
    queries.quality_verdicts: (0, 0, 0, 0, 0, True, False),
}


@pytest.mark.parametrize("rows", [0, 2])
@pytest.mark.parametrize(
    "query", EXPECTED_FOR_NULL_INPUT, ids=lambda query: query.__name__
)
def test_returns_one_default_row_per_null_input_row(
    spark, sample_data, tmp_path, query, rows
):
    for table in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(sample_data / "sf0.001" / f"{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * rows, schema), tmp_path / f"{table}.parquet"
        )
    expected = (None, *EXPECTED_FOR_NULL_INPUT[query])
    assert [row[: len(expected)] for row in to_tuples(query(spark, str(tmp_path)))] == [
        expected
    ] * rows
