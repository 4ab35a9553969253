"""Read CSV records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know whether it is inside
quotes. Only a line with an odd number of quotes can change that state; such a line is a quote transition (the `turn`
column). The first pass collects each split's transitions, which are enough to determine which lines form a multiline
record. The second pass shuffles only those lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.csv_text import (
    count_quotes,
    ends_inside_quotes,
    strip_carriage_return,
)
from wardhouse.operators.frames import union_all
from wardhouse.sources.files import escape_glob, scanned_file_name
from wardhouse.sources.layouts import Layout
from wardhouse.sources.scratch import materialize

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_KEY = ["layout", "file", "split"]
_LINE_KEY = ["layout", "line"]
_HEADER_RECORD_ID = -1


def _read_lines(
    spark: SparkSession, layout_id: int, layout: Layout, files: Sequence[str]
) -> DataFrame:
    """Read the lines of `files`. The `line` IDs are consecutive within each split."""
    text = F.col("value")
    is_transition = text.contains('"') & (count_quotes(text) % 2 == 1)
    return spark.read.text(
        [escape_glob(file) for file in files], lineSep=layout.line_end
    ).select(
        F.lit(layout_id).alias("layout"),
        F.lit(layout.header_lines).alias("header_lines"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.when(is_transition, ends_inside_quotes(text, layout.delimiter)).alias(
            "can_open"
        ),
        scanned_file_name().alias("file_name"),
        text.alias("text"),
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    transition = F.when(F.isnotnull("can_open"), F.struct("line", "can_open")).alias(
        "turn"
    )
    bounds = lines.groupBy(*_SPLIT_KEY, "header_lines", transition).agg(
        F.min("line").alias("first"), F.max("line").alias("last")
    )
    return bounds.groupBy(*_SPLIT_KEY, "header_lines").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    )


def _resolve_split_start_states(splits: DataFrame) -> DataFrame:
    """Compute each split's start state: the number of remaining header lines and the open record, if any.

    Inside a quoted field, any transition closes it. Outside, a transition opens one unless its unpaired quote is a literal
    in unquoted text. A split therefore preserves its start state, flips it, or resets it to a fixed state.
    """

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        return F.aggregate(
            "turns",
            F.lit(starts_in_quotes),
            lambda in_quotes, x: ~in_quotes & x["can_open"],
        )

    preceding = (
        Window.partitionBy("layout", "file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_changes = splits.select(
        *_SPLIT_KEY,
        "header_lines",
        (F.col("last") - F.col("first") + 1).alias("lines"),
        F.array_max("turns.line").alias("last_turn"),
        ends_in_quotes(False).cast("int").alias("flips"),
        (ends_in_quotes(False) == ends_in_quotes(True)).alias("resets"),
    ).withColumn("flips", F.zeroifnull(F.sum("flips").over(preceding)))
    flips_since_reset = F.col("flips") - F.zeroifnull(
        F.max(F.when(F.col("resets"), F.col("flips"))).over(preceding)
    )
    return state_changes.select(
        *_SPLIT_KEY,
        (F.col("header_lines") - F.zeroifnull(F.sum("lines").over(preceding))).alias(
            "header_left"
        ),
        F.when(
            flips_since_reset % 2 == 1,
            F.last("last_turn", ignorenulls=True).over(preceding),
        ).alias("open_record"),
    )


def _map_partial_lines_to_records(splits: DataFrame) -> DataFrame:
    """Map each `line` of a multiline record to the ID of its first line (`record`). Header lines map to -1."""
    states = splits.join(_resolve_split_start_states(splits), _SPLIT_KEY)
    first = F.col("first")
    last = F.col("last")
    line = F.col("turn.line")
    position = F.col("place")
    header_line = F.explode(
        F.sequence(first, F.least(last, first + F.col("header_left") - 1))
    ).alias("line")
    header_lines = states.filter("header_left > 0").select(
        "layout", header_line, F.lit(_HEADER_RECORD_ID).alias("record")
    )

    # Prepend a sentinel transition to each split to represent its start state.
    sentinel = F.struct(
        (first - 1).alias("line"), F.isnotnull("open_record").alias("can_open")
    )
    transitions = states.select(
        "*", F.posexplode(F.array_prepend("turns", sentinel)).alias("place", "turn")
    ).drop("turns")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy(position)
    last_reset_position = F.coalesce(
        F.max(F.when(~F.col("turn.can_open"), position)).over(split_window), F.lit(-1)
    )
    spans = transitions.select(
        "layout",
        ((position - last_reset_position) % 2 == 1).alias("opens"),
        F.greatest(line, first).alias("first"),
        F.coalesce(F.lead(line).over(split_window), last).alias("last"),
        F.when(position == 0, F.col("open_record")).otherwise(line).alias("record"),
    )
    fragments = spans.filter("opens").select(
        "layout", F.explode(F.sequence(first, last)).alias("line"), "record"
    )
    return (
        union_all([header_lines, fragments])
        .groupBy(*_LINE_KEY)
        .agg(F.min("record").alias("record"))
    )


def read_records(
    spark: SparkSession, files: Mapping[Layout, Sequence[str]]
) -> DataFrame:
    """Return the `text`, `file_name` and `layout` index of each record, excluding headers and empty records."""
    # Both passes must use the same file splits. The default depends on the executor count, which may change between them.
    if not spark.conf.get(_MIN_PARTITIONS_SETTING, None):
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    lines = union_all(
        _read_lines(spark, layout_id, *group)
        for layout_id, group in enumerate(files.items())
    )
    partial_lines = materialize(
        _map_partial_lines_to_records(materialize(_summarize_splits(lines)))
    )
    records = [lines.join(partial_lines, _LINE_KEY, "left_anti")]
    if not (
        fragments := partial_lines.filter(F.col("record") != _HEADER_RECORD_ID)
    ).isEmpty():
        line_texts = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
            "text"
        ]
        merged = F.call_function(
            "array_join",
            line_texts,
            F.lit([layout.line_end for layout in files])[F.col("layout")],
        )
        records.append(
            lines.join(fragments, _LINE_KEY)
            .groupBy("layout", "record", "file_name")
            .agg(merged.alias("text"))
        )
    text = strip_carriage_return(F.col("text")).alias("text")
    return union_all(
        df.filter(~F.col("text").isin("", "\r")).select("layout", "file_name", text)
        for df in records
    )
