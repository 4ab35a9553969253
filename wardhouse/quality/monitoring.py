"""Monitoring for raw loads: column profiles, late-arriving data, volume anomalies and key skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import quote_name
from wardhouse.functions.dates import day_of, days_between, month_of, utc_clock
from wardhouse.functions.parsing import parse_timestamp
from wardhouse.functions.text import trim_spaces
from wardhouse.models import tables as t
from wardhouse.operators.frames import (
    create_local_df,
    trim_columns,
    union_all,
    union_labelled,
)
from wardhouse.operators.statistics import (
    distribution,
    exact_percentile,
    frequent_values,
)
from wardhouse.operators.temporal import fill_calendar
from wardhouse.sources.csv_files import INGESTED_AT, source_columns
from wardhouse.sources.warehouse import Table, Tables

EVENT_TIMES = {
    t.PATIENTS: "signup_at",
    t.APPOINTMENTS: "scheduled_at",
    t.LAB_RESULTS: "collected_at",
}
MONITORED_KEYS = {
    t.APPOINTMENTS: ("patient_id", "provider_name"),
    t.LAB_RESULTS: ("patient_id", "test_name"),
}


def _union_sources(
    tables: Tables, get_columns: Callable[[Table], list[Column]]
) -> DataFrame:
    source_dfs = {
        table.name: tables[table].select(get_columns(table))
        for table in t.LOADED_NIGHTLY
    }
    return union_labelled("table_name", source_dfs)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each source column: null, blank, padded and exact distinct counts, max length and most frequent value.

    Pre-aggregates by value, so all metrics come from one scan and one large shuffle.
    """
    columns = source_columns(df)
    unpivoted = df.unpivot([], list(map(quote_name, columns)), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count long",
    )
    value = F.col("value")
    trimmed = trim_spaces("value")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("count")).alias("rarity"), "value"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    by_column = union_all([value_counts, zero_counts]).groupBy("column_name")
    return by_column.agg(
        F.sum("count").alias("row_count"),
        count_where(value.isNull()).alias("nulls"),
        count_where(trimmed == "").alias("blanks"),
        count_where((trimmed != "") & (trimmed != value)).alias("padded"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def column_profile(tables: Tables) -> DataFrame:
    """Profile every raw column before cleaning."""
    return union_labelled(
        "table_name",
        {table.name: profile_text_columns(tables[table]) for table in t.LOADED_NIGHTLY},
    )


def load_lateness(tables: Tables, late_after_days: int = 3) -> DataFrame:
    """Summarize the delay in days between event time and ingestion, per source and event month."""
    loads = _union_sources(
        tables,
        lambda table: [
            parse_timestamp(EVENT_TIMES[table]).alias("happened_at"),
            F.col(INGESTED_AT),
        ],
    )
    delays = loads.filter(F.isnotnull("happened_at")).select(
        "table_name",
        month_of("happened_at").alias("month"),
        days_between("happened_at", utc_clock(INGESTED_AT)).alias("delay"),
    )
    group_cols = ["table_name", "month"]
    by_month = distribution(delays, group_cols, "delay").groupBy(*group_cols)
    return by_month.agg(
        F.sum("tied").alias("row_count"),
        F.sum(
            F.when(F.col("delay") > late_after_days, F.col("tied")).otherwise(0)
        ).alias("late_rows"),
        exact_percentile("delay", 0.5).alias("median_days"),
        exact_percentile("delay", 0.95).alias("p95_days"),
        F.max("delay").alias("max_days"),
    )


def load_volume_anomalies(
    tables: Tables, baseline_weeks: int = 4, tolerance: float = 2.0
) -> DataFrame:
    """Compare each source's nightly row count with the same weekday in prior weeks, including nights with no rows."""
    loads = _union_sources(
        tables, lambda _: [day_of(utc_clock(INGESTED_AT)).alias("load_date")]
    )
    daily_counts = loads.groupBy("table_name", "load_date").agg(
        F.count("*").alias("row_count")
    )
    window = Window.partitionBy("table_name").orderBy("load_date")
    lagged_counts = [
        F.lag("row_count", 7 * weeks).over(window)
        for weeks in range(1, baseline_weeks + 1)
    ]
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count > baseline * tolerance, "spike")
        .when(row_count < baseline / tolerance, "drop")
        .otherwise("ok")
    )
    return (
        fill_calendar(daily_counts, ["table_name"], "load_date")
        .withColumn("baseline", sum(lagged_counts) / baseline_weeks)
        .withColumn("verdict", status)
    )


def heavy_keys(tables: Tables, min_share: float = 0.0075) -> DataFrame:
    """Find hot keys, such as shared accounts, that make up a large share of the raw rows.

    Allowing for the sketch's error, the default threshold returns every value in at least 1% of the rows and no
    value in less than 0.5%.
    """

    def find_hot_keys(table: Table) -> DataFrame:
        df = trim_columns(tables[table], MONITORED_KEYS[table])
        return union_labelled(
            "column_name",
            {c: frequent_values(df, c, min_share) for c in MONITORED_KEYS[table]},
        )

    return union_labelled(
        "table_name", {table.name: find_hot_keys(table) for table in MONITORED_KEYS}
    )
