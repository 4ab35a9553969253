"""Backfill lab result flags after the laboratory revises its reference ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.models import tables as t
from wardhouse.models.gold import agg_lab_results_by_test
from wardhouse.models.silver import flag_results
from wardhouse.sources.warehouse import Warehouse


def reflag_lab_results(warehouse: Warehouse, revised_ranges: DataFrame) -> DataFrame:
    """Store the revised raw ranges, recompute the silver flags, rebuild gold, and return results whose flag changed.

    The ranges are fully overwritten, so results of an omitted test become normal. All three tables update atomically.
    """
    with warehouse.change() as draft:
        ranges = draft.replace(t.LAB_RANGES, revised_ranges)
        lab_results = draft[t.STG_LAB_RESULTS].drop("normal_low", "normal_high")
        reflagged = flag_results(
            lab_results.withColumnRenamed("result_flag", "old_flag"), ranges
        )
        stored_results = draft.replace(t.STG_LAB_RESULTS, reflagged.drop("old_flag"))
        draft.replace(t.MONTHLY_LAB_RESULTS, agg_lab_results_by_test(stored_results))
    return reflagged.filter(F.col("old_flag") != F.col("result_flag")).select(
        "result_id",
        "patient_id",
        "test_name",
        "result_value",
        "collected_at",
        "old_flag",
        F.col("result_flag").alias("new_flag"),
        "normal_low",
        "normal_high",
    )
