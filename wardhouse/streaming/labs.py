"""Streaming jobs for raw lab results: alerts and weekly metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.functions.dates import days_between, utc_clock, week_of
from wardhouse.functions.numbers import percent
from wardhouse.models import tables as t
from wardhouse.models.silver import stg_lab_results
from wardhouse.models.terms import is_abnormal
from wardhouse.operators.joins import Salt, lookup
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.warehouse import Draft, Table, Warehouse
from wardhouse.streaming.sink import publish_aggregate, publish_state_updates

LAB_ALERTS = Table("gold", "lab_alerts")
WEEKLY_LAB_RESULTS = Table("gold", "weekly_lab_results")

_ALERT_KEY = ["result_id", "patient_id", "test_name", "result_value", "collected_at"]


def emit_lab_alerts(
    lab_results: DataFrame, ranges: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append one alert per abnormal result, enriched with the patient's email as of processing time.

    Duplicates never trigger a second alert, however late they arrive, but an amended value does. Deduplication uses
    an aggregate rather than `dropDuplicates` because partial aggregation collapses duplicates before the shuffle.
    """
    new_alerts = (
        stg_lab_results(lab_results, ranges)
        .filter(is_abnormal())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_ALERT_KEY, "result_flag")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def process_batch(draft: Draft, alerts: DataFrame) -> None:
        contacts = draft[t.STG_PATIENTS].select(
            "patient_id", F.lit(True).alias("patient_known"), "email"
        )
        enriched = lookup(alerts, contacts, ["patient_id"], salt=Salt("result_id"))
        draft.append(LAB_ALERTS, enriched.fillna({"patient_known": False}))

    return publish_state_updates(new_alerts, warehouse, LAB_ALERTS.name, process_batch)


def aggregate_weekly_metrics(
    lab_results: DataFrame, ranges: DataFrame, late_after_days: int = 21
) -> DataFrame:
    """Compute result counts and the abnormal rate per test and week from raw batch or streaming input.

    Rows loaded `late_after_days` or more after the start of their week are counted separately. Unlike a watermark,
    this check is independent of processing time and order.
    """
    week = week_of("collected_at")
    is_late = days_between(week, utc_clock(INGESTED_AT)) >= late_after_days
    result_count = F.count_if(~is_late)
    abnormal_count = F.count_if(~is_late & is_abnormal())
    return (
        stg_lab_results(lab_results, ranges, INGESTED_AT)
        .filter(F.isnotnull("collected_at"))
        .groupBy("test_name", week.alias("week_start"))
        .agg(
            result_count.alias("results"),
            abnormal_count.alias("abnormal_results"),
            percent(abnormal_count, result_count).alias("abnormal_rate_pct"),
            F.count_if(is_late).alias("late_results"),
        )
    )


def maintain_weekly_metrics(
    lab_results: DataFrame, ranges: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the `aggregate_weekly_metrics` output for a stream. The state holds three counts per test and week."""
    metrics = aggregate_weekly_metrics(lab_results, ranges)
    return publish_aggregate(
        metrics, warehouse, WEEKLY_LAB_RESULTS, ["test_name", "week_start"]
    )
