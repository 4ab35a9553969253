"""Helpers for building small test inputs and evaluating column functions."""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import to_tuples
from wardhouse.models import tables as t
from wardhouse.models.catalog import ClinicTables
from wardhouse.models.terms import REPORTING_DATE
from wardhouse.operators.frames import create_local_df
from wardhouse.sources.warehouse import Table

# One valid, synthetic raw row per table, so each test only needs to override the relevant fields.
_VALID_ROWS = {
    t.PATIENTS: (
        "P1",
        "Ada",
        "Love",
        "f",
        "1990-01-01",
        "CA",
        None,
        "2024-01-01 09:00:00",
    ),
    t.APPOINTMENTS: (
        "A1",
        "P1",
        "Dr. A",
        "Intake",
        "2024-01-10 10:00:00",
        "completed",
        "30",
        "100",
    ),
    t.LAB_RESULTS: ("L1", "P1", "Sugar", "5", "%", "2024-01-10 08:00:00"),
    t.LAB_RANGES: ("Sugar", "4", "6"),
}


def load_time(day: int) -> datetime:
    """Return the ingestion timestamp for the given day of June 2024."""
    return datetime(2024, 6, day, tzinfo=UTC)


def make_bronze_df(spark: SparkSession, table: Table, *overrides: dict) -> DataFrame:
    """Build a bronze DataFrame with one row per dict, overriding valid defaults. `load` sets the ingestion day."""
    columns = t.SOURCE_COLUMNS[table]
    defaults = dict(
        zip(columns, _VALID_ROWS[table], strict=True), _source_file="file.csv", load=1
    )
    rows = [defaults | override for override in overrides]
    records = [
        (*[row[name] for name in columns], row["_source_file"], load_time(row["load"]))
        for row in rows
    ]
    schema = (
        ", ".join(f"{name} string" for name in columns)
        + ", _source_file string, _ingested_at timestamp"
    )
    return create_local_df(spark, records, schema)


def make_clinic_tables(
    spark: SparkSession, **overrides: Iterable[dict]
) -> ClinicTables:
    """Build `ClinicTables` from `make_bronze_df` overrides keyed by table name. Omitted tables are empty."""
    return ClinicTables(
        lambda table: make_bronze_df(spark, table, *overrides.get(table.name, ())),
        REPORTING_DATE,
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    inputs: Iterable,
    types: Sequence[str],
) -> list:
    """Evaluate a column function on each input. An input is a single value, or a tuple if there are several `types`."""
    rows = [
        (i, *(value if len(types) > 1 else [value])) for i, value in enumerate(inputs)
    ]
    df = create_local_df(
        spark,
        rows,
        ", ".join(["number int", *[f"c{i} {dtype}" for i, dtype in enumerate(types)]]),
    )
    # Force a shuffle so the function runs through codegen, as in real jobs, instead of being constant-folded.
    result_df = df.repartition(1).select(
        "number", column_fn(*map(F.col, df.columns[1:]))
    )
    return [
        result for _, result in sorted(to_tuples(result_df), key=lambda row: row[0])
    ]
