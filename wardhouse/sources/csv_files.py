"""Read CSV files with headers as raw strings, using the same parsing rules regardless of file size."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.columns import first_match
from wardhouse.functions.csv_text import has_valid_quoting, split_fields
from wardhouse.functions.text import empty_to_null
from wardhouse.sources.layouts import (
    Layout,
    UnreadableFiles,
    group_files_by_layout,
    list_files,
)
from wardhouse.sources.records import read_records

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
LINEAGE = (SOURCE_FILE, INGESTED_AT)

MALFORMED_RECORD = "[MALFORMED_CSV_RECORD]"


def source_columns(df: DataFrame) -> list[str]:
    """Return a bronze table's column names, excluding the lineage columns."""
    return [column for column in df.columns if column not in LINEAGE]


def lineage(file_name: Column, ingested_at: datetime) -> list[Column]:
    """Build a bronze table's two trailing lineage columns: the source file name and a constant ingestion timestamp."""
    return [file_name.alias(SOURCE_FILE), F.lit(ingested_at).alias(INGESTED_AT)]


def _lookup_by_layout(values: Sequence) -> Column:
    return F.lit(values)[F.col("layout")]


def _with_fields(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse each record into a `fields` array. Evaluating it fails if the field count does not match the header."""
    text = F.col("text")
    delimiters = [layout.delimiter for layout in layouts]
    parsed_fields = first_match(
        (
            (_lookup_by_layout(delimiters) == delimiter)
            & has_valid_quoting(text, delimiter),
            split_fields(text, delimiter),
        )
        for delimiter in sorted(set(delimiters))
    )
    field_count_matches = F.size("fields") == _lookup_by_layout(
        [len(layout.header) for layout in layouts]
    )
    error_message = F.format_string(
        f"{MALFORMED_RECORD} a record of %s does not match its header", "file_name"
    )
    validated_fields = F.when(field_count_matches, F.col("fields")).otherwise(
        F.raise_error(error_message)
    )
    return records.withColumn("fields", parsed_fields).withColumn(
        "fields", validated_fields
    )


def read_csv_files(
    spark: SparkSession, files: Iterable[str], ingested_at: datetime
) -> DataFrame | None:
    """Read `files` using the same rules as `read_raw_csv`. Return None if no file has a header."""
    files_by_layout = group_files_by_layout(spark, files)
    if not files_by_layout:
        return None
    index_maps = [
        {name.lower(): index for index, name in enumerate(layout.header)}
        for layout in files_by_layout
    ]
    names: dict[str, str] = {}
    for index_map, (layout, layout_files) in zip(
        index_maps, files_by_layout.items(), strict=True
    ):
        if len(index_map.keys() - set(LINEAGE)) < len(layout.header):
            raise UnreadableFiles(
                f"the header of {layout_files[0]} repeats a name or uses that of a lineage column"
            )
        names |= {
            key: layout.header[index]
            for key, index in index_map.items()
            if key not in names
        }

    def extract_column(key: str) -> Column:
        return empty_to_null(
            F.get("fields", _lookup_by_layout([m.get(key, -1) for m in index_maps]))
        ).alias(names[key])

    records = _with_fields(read_records(spark, files_by_layout), list(files_by_layout))
    return records.select(
        *map(extract_column, names), *lineage(F.col("file_name"), ingested_at)
    )


def read_raw_csv(
    spark: SparkSession, path: str, *, ingested_at: datetime | None = None
) -> DataFrame:
    """Read a CSV file, or all files under a directory, as string columns and append the two lineage columns.

    The delimiter, line ending and columns are inferred from each file's header, so all three may vary by file. Empty
    fields become null; other values are preserved byte for byte. A quote inside an unquoted field is a literal. The job
    fails if a record's field count differs from its header's, or if a quoted field is not properly terminated.
    """
    df = read_csv_files(
        spark, list_files(spark, path), ingested_at or datetime.now(UTC)
    )
    if df is None:
        raise UnreadableFiles(f"no file in {path} has a header")
    return df
