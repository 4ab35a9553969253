"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.frames import create_local_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "node",
    "draw",
    "tilt",
    "ticket",
    "names",
    "edits",
    "blocks",
    "place",
    "_salt",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, deterministic for a given seed. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Return the text with `edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, with `CONFLICTING_COLUMNS` appended."""
    records = [(*(*row, "web")[:3], *CONFLICTING_COLUMNS) for row in rows]
    schema = ", ".join(
        [
            "doc_id long, text string, source string",
            *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
        ]
    )
    return create_local_df(spark, records, schema).repartition(3)


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the extra columns added by `make_documents_df` are unchanged in the first row."""
    assert df.toArrow().select(CONFLICTING_COLUMNS).to_pylist()[0] == {
        name: name for name in CONFLICTING_COLUMNS
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            data_dir / f"{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]
