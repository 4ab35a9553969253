"""Validate untrusted CSV files line by line, so a malformed line never affects adjacent lines.

The input is a DataFrame of lines: `line_id` (order within a file), `file_name`, `received_at` and `line_text`.
A file's first line is its header. It is aggregated and joined back, so large files are still processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardhouse.functions.csv_text import (
    has_valid_quoting,
    split_fields,
    strip_bom,
    strip_carriage_return,
)
from wardhouse.functions.text import empty_to_null, trim_spaces
from wardhouse.operators.joins import Salt, lookup
from wardhouse.sources.files import scanned_file_name

LOADED = "loaded"
MALFORMED_OUTCOMES = ("bad_quotes", "wrong_field_count")


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from text files in batch or streaming mode. Pass the result to `number_lines` to add `line_id`."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block_start"),
        scanned_file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        # Spark strips the BOM from a file's first line; strip it from repeated headers too.
        strip_bom(F.col("value")).alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add `line_id` to scanned lines. It is the line number, with gaps at the split boundaries of large files."""
    block_window = Window.partitionBy("file_name", "block_start").orderBy("position")
    return lines.withColumn("position", F.monotonically_increasing_id()).select(
        (F.col("block_start") + F.row_number().over(block_window)).alias("line_id"),
        "file_name",
        "received_at",
        "line_text",
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header line and lowercased column `names`."""
    fields = split_fields(strip_bom(F.col("header")))
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            strip_carriage_return(F.min_by("line_text", "line_id")).alias("header"),
            F.min("received_at").alias("received_at"),
            (F.count("*") - 1).alias("data_lines"),
        )
        .withColumn(
            "names", F.transform(fields, lambda name: F.lower(trim_spaces(name)))
        )
    )


def classify_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign an `outcome` to each non-header line and, if it is `loaded`, extract the requested `columns` as strings.

    The other outcomes are, in order of precedence: `blank`, `repeated_header`, `bad_quotes` (a quoted field is
    unterminated or has text after its closing quote) and `wrong_field_count`. Columns are resolved by header name.
    Missing columns and empty fields are null, and unknown columns are ignored.
    """
    layouts = _extract_headers(lines).select(
        "file_name",
        "header_id",
        "header",
        F.size("names").alias("width"),
        F.struct(
            *[
                F.array_position("names", name).cast("int").alias(name)
                for name in columns
            ]
        ).alias("places"),
    )
    text = F.col("text")
    outcome = (
        F.when(text == "", "blank")
        .when(text == F.col("header"), "repeated_header")
        .when(~has_valid_quoting(text), "bad_quotes")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .otherwise(LOADED)
    )

    def extract_column(name: str) -> Column:
        field = F.get("fields", F.col("places")[name] - 1)
        return F.when(F.col("outcome") == LOADED, empty_to_null(field)).alias(name)

    return (
        lookup(lines, layouts, ["file_name"], "inner", salt=Salt("line_id"))
        .filter(F.col("line_id") != F.col("header_id"))
        .withColumn("text", strip_carriage_return(F.col("line_text")))
        .withColumn("fields", split_fields(text))
        .withColumn("outcome", outcome)
        .select(*lines.columns, "outcome", *map(extract_column, columns))
    )


def detect_header_drift(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each file's missing and extra header columns, and whether the expected columns are reordered."""
    expected = F.lit(list(expected_columns))

    def format_names(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_remove(names, "")), ",")

    return _extract_headers(lines).select(
        "file_name",
        "received_at",
        "data_lines",
        format_names(F.array_except(expected, "names")).alias("missing_columns"),
        format_names(F.array_except("names", expected)).alias("extra_columns"),
        (
            F.array_intersect("names", expected) != F.array_intersect(expected, "names")
        ).alias("reordered"),
    )
