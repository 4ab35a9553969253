"""Event-time operators: as-of joins, sessionization, interval overlaps and rolling distinct counts.

None of them self-joins the events of a key. Windows partitioned by key alone see at most one row per calendar day.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.functions.dates import day_of
from wardhouse.operators.frames import fill_zero, union_all
from wardhouse.operators.joins import Salt, lookup
from wardhouse.operators.sequences import (
    Ordering,
    by_local_time,
    with_running_aggregates,
)
from wardhouse.sources.scratch import materialize

_DAILY_SKEW_THRESHOLD = 2_000_000


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    salt: Salt | None = None,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before the row's timestamp.

    `forward` matches the earliest event at or after the timestamp instead, and `strict` excludes exact matches.
    Events sharing a key and timestamp should be identical; see `dedup_first`. Null keys and timestamps never match.

    Matching runs on distinct timestamps, so any number of rows may share a key and timestamp. If many do, pass
    `salt` to reduce skew when the matches are joined back to the rows.
    """
    value_cols = [
        column for column in events.columns if column not in (*keys, event_time_col)
    ]
    row_times = df.select(*keys, row_time_col)
    event_structs = events.select(
        *keys,
        F.col(event_time_col).alias(row_time_col),
        F.struct(event_time_col, *value_cols).alias("_here"),
    )
    agg_func = F.min if forward else F.max
    timeline = (
        union_all([row_times, event_structs])
        .filter(all_not_null(*keys, row_time_col))
        .groupBy(*keys, row_time_col)
        .agg(agg_func("_here").alias("_here"))
    )
    timeline = with_running_aggregates(
        timeline,
        by_local_time(keys, row_time_col, descending=forward),
        _passed=(agg_func, "_here"),
    )
    match = F.col("_passed") if strict else F.coalesce("_here", "_passed")
    matches = timeline.filter(match.isNotNull()).select(
        *keys, row_time_col, match.alias("_match")
    )
    return lookup(
        df,
        matches.select(*keys, row_time_col, "_match.*"),
        [*keys, row_time_col],
        salt=salt,
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add a 1-based session number as `output_col`. Inactivity longer than `gap` starts a new session.

    `gap` must be at least a day, so a day never contains two sessions and the window can run on daily aggregates.
    """
    if gap < timedelta(days=1):
        raise ValueError(f"the gap between sessions must be at least a day, not {gap}")
    events_with_day = events.withColumn("_day", day_of(time_col))
    daily_bounds = events_with_day.groupBy(*keys, "_day").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    sessions = daily_bounds.withColumn(
        "_resumes", F.col("_first") - F.lag("_last").over(window) > F.lit(gap)
    ).select(
        *keys,
        "_day",
        (F.count_if("_resumes").over(window) + 1).cast("int").alias(output_col),
    )
    return lookup(events_with_day, sessions, [*keys, "_day"]).drop("_day")


def _explode_boundaries(start_col: str, end_col: str) -> Column:
    """Explode each interval into two boundary rows, with `_time` and an `_opens` flag that is true for the start."""
    boundaries = ((start_col, True), (end_col, False))
    return F.inline(
        F.array(
            *[
                F.struct(F.col(column).alias("_time"), F.lit(is_start).alias("_opens"))
                for column, is_start in boundaries
            ]
        )
    )


def count_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
    crowded_day: int = _DAILY_SKEW_THRESHOLD,
) -> DataFrame:
    """Add the number of other overlapping intervals with the same key as `output_col`. Intervals are end-exclusive.

    The overlaps are the intervals that start before this one ends, minus those that have ended by its start.
    Both are running counts, so cost does not depend on the number of overlapping pairs. Skewed keys, with more than
    `crowded_day` boundaries on one day, use a slower, equivalent plan in which no task holds a full day's intervals.
    """
    indexed_df = materialize(
        intervals.withColumn("_row", F.monotonically_increasing_id())
    )
    daily_counts = (
        indexed_df.select(*keys, _explode_boundaries(start_col, end_col))
        .groupBy(F.xxhash64(F.lit(0), *keys), day_of("_time"))
        .count()
    )
    skewed_keys = materialize(
        daily_counts.toDF("_key", "_day", "size")
        .filter(F.col("size") > crowded_day)
        .select("_key")
    )
    if skewed_keys.isEmpty():
        return _count_overlaps_by_row(indexed_df, keys, start_col, end_col, output_col)
    keyed_df = indexed_df.withColumn("_key", F.xxhash64(F.lit(0), *keys))
    unskewed_df, skewed_df = (
        keyed_df.join(skewed_keys, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    skewed_overlaps = _count_overlaps_by_timestamp(
        skewed_df.drop("_row"), keys, start_col, end_col, output_col
    )
    return _count_overlaps_by_row(
        unskewed_df, keys, start_col, end_col, output_col
    ).unionByName(skewed_overlaps)


def _count_overlaps_by_row(
    indexed_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Count overlaps on boundary rows that keep all interval columns, avoiding a join back to the intervals."""
    is_start = F.col("_opens")
    # At equal timestamps, ends sort before starts. Each uses only the other's count, so remaining ties do not matter.
    sweep_cols = {
        "_place": F.struct("_time", is_start),
        "_starts": is_start.cast("int"),
        "_ends": (~is_start).cast("int"),
    }
    boundaries = indexed_df.select(
        "*", _explode_boundaries(start_col, end_col)
    ).withColumns(sweep_cols)
    ordering = Ordering(keys, "_place", day_of("_time"))
    running_counts = with_running_aggregates(
        boundaries, ordering, _started=(F.sum, "_starts"), _ended=(F.sum, "_ends")
    )
    signed_count = F.when(F.col("_place._opens"), -F.col("_ended")).otherwise(
        F.col("_started")
    )
    overlap_count = F.when(
        all_not_null(*keys, start_col, end_col), F.sum(F.zeroifnull(signed_count)) - 1
    )
    return (
        running_counts.groupBy(*indexed_df.columns)
        .agg(overlap_count.alias(output_col))
        .drop("_row")
    )


def _count_overlaps_by_timestamp(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Compute running counts over distinct timestamps and join them back to the intervals."""
    timeline = (
        intervals.select(*keys, _explode_boundaries(start_col, end_col))
        .groupBy(*keys, "_time")
        .agg(
            F.count_if("_opens").alias("_starts"),
            F.count_if(~F.col("_opens")).alias("_ends"),
        )
    )
    timeline = with_running_aggregates(
        timeline,
        by_local_time(keys, "_time"),
        _started=(F.sum, "_starts"),
        _ended=(F.sum, "_ends"),
    )
    timeline = materialize(fill_zero(timeline, ["_started", "_ended"]))
    counts_at_start = timeline.select(
        *keys,
        F.col("_time").alias(start_col),
        (F.col("_ended") + F.col("_ends")).alias("_over"),
    )
    counts_at_end = timeline.select(*keys, F.col("_time").alias(end_col), "_started")
    joined_df = lookup(
        lookup(intervals, counts_at_start, [*keys, start_col]),
        counts_at_end,
        [*keys, end_col],
    )
    return joined_df.withColumn(
        output_col, F.col("_started") - F.col("_over") - 1
    ).drop("_started", "_over")


def fill_calendar(daily_df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add rows for missing dates between each key's first and last date, with the other columns set to zero."""
    gap_end = F.coalesce(
        F.date_sub(
            F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
        ),
        date_col,
    )
    metric_cols = [
        column for column in daily_df.columns if column not in (*keys, date_col)
    ]
    return (
        daily_df.withColumn("_gap_end", gap_end)
        .withColumn("_date", F.explode(F.sequence(date_col, "_gap_end")))
        .withColumns(
            {
                name: F.when(F.col("_date") == F.col(date_col), F.col(name)).otherwise(
                    0
                )
                for name in metric_cols
            }
        )
        .select(*keys, F.col("_date").alias(date_col), *metric_cols)
    )


def rolling_distinct(
    events: DataFrame, id_col: str, date_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Compute exact rolling distinct counts of `id_col`. `windows` maps output columns to trailing window sizes in days.

    Each active date counts its ID until the window expires or the ID is active again. Each count is therefore a
    running sum of entries and exits, which avoids exploding events into every window that contains them.
    """

    def make_delta(name: str, offset_days: Column, sign: int) -> Column:
        return F.struct(
            F.lit(name).alias("_span"),
            F.date_add(date_col, offset_days).alias(date_col),
            F.lit(sign).alias("_sign"),
        )

    days_to_next = F.datediff(
        F.lead(date_col).over(Window.partitionBy(id_col).orderBy(date_col)), date_col
    )
    entries = [make_delta(name, F.lit(0), +1) for name in windows]
    exits = [
        make_delta(name, F.least("_stay", F.lit(window_days)), -1)
        for name, window_days in windows.items()
    ]
    signed_count = F.col("count") * F.col("_sign")
    daily_deltas = (
        events.filter(all_not_null(id_col, date_col))
        .select(id_col, date_col)
        .distinct()
        .select(
            date_col, F.least(days_to_next, F.lit(max(windows.values()))).alias("_stay")
        )
        .groupBy(date_col, "_stay")
        .count()
        .select("count", F.inline(F.array(*entries, *exits)))
        .groupBy(date_col)
        .agg(
            F.max(F.when(F.col("_sign") > 0, F.col(date_col))).alias("_active_day"),
            *[
                F.sum(F.when(F.col("_span") == name, signed_count)).alias(name)
                for name in windows
            ],
        )
        .withColumn("_last_day", F.max("_active_day").over(Window.partitionBy()))
        .filter(F.col(date_col) <= F.col("_last_day"))
        .select(date_col, *windows)
    )
    cumulative_window = Window.orderBy(date_col)
    return fill_calendar(daily_deltas, [], date_col).select(
        date_col, *[F.sum(name).over(cumulative_window).alias(name) for name in windows]
    )
