"""Ingest raw files into bronze as unmodified string columns, with lineage metadata."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.columns import quote_name
from wardhouse.models import tables as t
from wardhouse.operators.frames import create_local_df, union_all, union_labelled
from wardhouse.session import run_for_each
from wardhouse.sources.csv_files import (
    INGESTED_AT,
    MALFORMED_RECORD,
    SOURCE_FILE,
    lineage,
    read_raw_csv,
    source_columns,
)
from wardhouse.sources.files import Folder
from wardhouse.sources.layouts import (
    DELIMITER_NAMES,
    UnreadableFiles,
    file_name,
    group_files_by_layout,
    list_files,
)
from wardhouse.sources.lines import MALFORMED_OUTCOMES, LOADED, classify_lines
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Table, Tables, Warehouse

log = logging.getLogger(__name__)

INBOX_QUARANTINE = Table("audit", "inbox_quarantine")


@dataclass(frozen=True)
class BronzeLoad:
    """The result of a bronze load: the stored data of each `loaded` table and the error for each `failed` one."""

    loaded: dict[Table, DataFrame]
    failed: dict[Table, str]


def find_entities(spark: SparkSession, raw_dir: str) -> dict[Table, str]:
    """Map each entity's bronze table to its source: an `<entity>.csv` file or an `<entity>` directory of CSV files."""
    folder = Folder(spark, raw_dir)
    entities: dict[Table, str] = {}
    for entry in folder.entries():
        if entry.is_folder or entry.name.endswith(".csv"):
            table = Table("bronze", entry.name.removesuffix(".csv"))
            if table in entities:
                raise ValueError(
                    f"{raw_dir} holds {table.name} both as a file and as a folder"
                )
            entities[table] = f"{folder.path}/{entry.name}"
    if not entities:
        raise FileNotFoundError(f"there are no CSV files to load in {raw_dir}")
    return entities


def load_each(
    spark: SparkSession,
    entities: dict[Table, str],
    loader: Callable[[Table], DataFrame | None],
) -> BronzeLoad:
    """Load all entities concurrently and report those with malformed files. `loader` returns None if there are no files."""
    result = BronzeLoad({}, {})

    def try_load(table: Table) -> None:
        try:
            if (df := loader(table)) is not None:
                result.loaded[table] = df
        except UnreadableFiles as error:
            result.failed[table] = str(error)
        except (Py4JJavaError, PySparkException) as error:
            if MALFORMED_RECORD not in str(error):
                raise
            result.failed[table] = (
                f"a record in {entities[table]} does not match its header"
            )

    run_for_each(spark, try_load, entities)
    for table, reason in result.failed.items():
        log.error("%s was not loaded: %s", table, reason)
    return result


def load_entities(
    entities: dict[Table, str], warehouse: Warehouse, fingerprint: str | None = None
) -> BronzeLoad:
    """Overwrite each bronze table from its source files. A table with a malformed file is left unchanged."""

    def load_table(table: Table) -> DataFrame:
        return warehouse.replace(
            table, read_raw_csv(warehouse.spark, entities[table]), fingerprint
        )

    return load_each(warehouse.spark, entities, load_table)


def load_bronze(raw_dir: str, warehouse: Warehouse) -> BronzeLoad:
    """Load each entity in a directory of CSV exports into its own bronze table."""
    return load_entities(find_entities(warehouse.spark, raw_dir), warehouse)


def _sums(columns: Sequence[str]) -> dict[str, Column]:
    agg_exprs = {"row_count": F.count("*")}
    for index, name in enumerate(map(quote_name, columns)):
        agg_exprs |= {
            f"nulls_{index}": F.count_if(F.isnull(name)),
            f"chars_{index}": F.sum(F.length(name)),
        }
    return agg_exprs


def _unpivot_totals(columns: Sequence[str]) -> Column:
    """Unpivot a row of `_sums` aggregates into one row per column."""

    def build_column_stats(index: int) -> Column:
        null_count = F.col(f"nulls_{index}").alias("null_count")
        total_chars = F.col(f"chars_{index}").alias("total_chars")
        return F.struct(
            F.lit(columns[index]).alias("column_name"),
            "row_count",
            null_count,
            total_chars,
        )

    return F.inline(F.array(*map(build_column_stats, range(len(columns)))))


def _control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals, pre-aggregating by file so the two distinct counts do not expand the full table."""
    columns = source_columns(df)
    agg_exprs = _sums(columns)
    file_totals = df.groupBy(SOURCE_FILE, INGESTED_AT).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    table_totals = file_totals.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in agg_exprs],
        F.count_distinct(SOURCE_FILE).alias("source_files"),
        F.count_distinct(INGESTED_AT).alias("load_times"),
    )
    return table_totals.select(_unpivot_totals(columns), "source_files", "load_times")


def describe_bronze(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return control totals per table and source column, for reconciling a load against its source files."""
    if not tables:
        totals_schema = "row_count long, null_count long, total_chars long, source_files long, load_times long"
        return create_local_df(
            spark, [], f"table_name string, column_name string, {totals_schema}"
        )
    return union_labelled(
        "table_name", {table.name: _control_totals(df) for table, df in tables.items()}
    )


def describe_files(spark: SparkSession, raw_dir: str, tables: Tables) -> DataFrame:
    """Return control totals per file and header column, along with the detected delimiter."""
    entities = find_entities(spark, raw_dir) if tables else {}
    group_keys = ["table_name", "file_name", "column_name"]
    metric_cols = ["row_count", "null_count", "total_chars"]
    layouts = [
        (
            table.name,
            sorted(set(map(file_name, files))),
            layout.header,
            DELIMITER_NAMES[layout.delimiter],
        )
        for table in tables
        for layout, files in group_files_by_layout(
            spark, list_files(spark, entities[table])
        ).items()
    ]
    schema = "table_name string, file_name array<string>, column_name array<string>, delimiter string"
    headers = create_local_df(spark, layouts, schema).withColumn(
        "file_name", F.explode("file_name")
    )
    parts = [
        headers.withColumn("column_name", F.explode("column_name")).withColumns(
            dict.fromkeys(metric_cols, F.lit(0))
        )
    ]
    for table, df in tables.items():
        columns = source_columns(df)
        grouped_by_file = df.groupBy(
            F.lit(table.name).alias("table_name"), F.col(SOURCE_FILE).alias("file_name")
        )
        file_totals = grouped_by_file.agg(
            *[expr.alias(name) for name, expr in _sums(columns).items()]
        )
        parts.append(
            file_totals.select("table_name", "file_name", _unpivot_totals(columns))
        )
    agg_exprs = [
        F.max("delimiter").alias("delimiter"),
        *[F.sum(name).alias(name) for name in metric_cols],
    ]
    return (
        union_all(parts)
        .groupBy(*group_keys)
        .agg(*agg_exprs)
        .filter(F.isnotnull("delimiter"))
    )


def append_inbox_lines(draft: Draft, lines: DataFrame) -> DataFrame:
    """Append valid lines from booking desk files to bronze, and malformed lines to the quarantine table.

    Return every non-header line with its outcome and appointment columns.
    """
    columns = t.SOURCE_COLUMNS[t.APPOINTMENTS]
    classified = materialize(classify_lines(lines, columns))
    lineage_cols = lineage(F.col("file_name"), datetime.now(UTC))
    outcome = F.col("outcome")
    rows_by_table = {
        t.INBOX_APPOINTMENTS: classified.filter(outcome == LOADED).select(
            *columns, *lineage_cols
        ),
        INBOX_QUARANTINE: classified.filter(outcome.isin(*MALFORMED_OUTCOMES)).select(
            "line_id", "line_text", outcome.alias("reason"), *lineage_cols
        ),
    }
    run_for_each(
        draft.spark,
        lambda table: draft.append(table, rows_by_table[table]),
        rows_by_table,
    )
    return classified.select("line_id", "file_name", "outcome", *columns)


def load_inbox(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the inbox's bronze and quarantine tables from `lines`, and return each line's outcome."""
    with warehouse.change() as draft:
        draft.drop(t.INBOX_APPOINTMENTS)
        draft.drop(INBOX_QUARANTINE)
        return append_inbox_lines(draft, lines)


def inbox_summary(tables: Tables) -> DataFrame:
    """Count the loaded lines, quarantined lines and distinct loaded appointments for each inbox file."""
    loaded = tables[t.INBOX_APPOINTMENTS].select(SOURCE_FILE, "appointment_id")
    combined = union_all(
        [loaded, tables[INBOX_QUARANTINE].select(SOURCE_FILE, "reason")]
    )
    return combined.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count_if(F.isnull("reason")).alias("loaded_rows"),
        F.count("reason").alias("quarantined_rows"),
        F.count_distinct("appointment_id").alias("appointment_ids"),
    )
