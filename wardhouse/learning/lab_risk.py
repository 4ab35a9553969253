"""Predict whether a patient's next result for a lab test will be abnormal."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import day_of
from wardhouse.learning.classifier import (
    DEFAULT_CUTOFF,
    predict_probability,
    with_patient_details,
)
from wardhouse.models import tables as t
from wardhouse.models.terms import is_abnormal
from wardhouse.operators.joins import Salt
from wardhouse.operators.sequences import by_local_time, with_running_aggregates
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

_SERIES_KEYS = ["patient_id", "test_name"]


def _out_of_range_score() -> Column:
    """Score the signed distance to the nearest reference range bound, from -1 (well inside) to 1 (far outside)."""
    value = F.col("result_value")
    low = F.col("normal_low")
    high = F.col("normal_high")
    scale = F.abs(F.coalesce(high - low, high, low))
    scaled_distance = F.try_divide(F.greatest(low - value, value - high), scale)
    return F.zeroifnull(F.nanvl(F.tanh(scaled_distance * 2), F.lit(0.0)))


def _build_reading_features(tables: Tables) -> DataFrame:
    """Build one row per patient, test and timestamp. Features use only strictly earlier readings to avoid leakage."""
    readings = (
        tables[t.STG_LAB_RESULTS]
        .filter(
            F.isnotnull("collected_at")
            & (F.isnotnull("normal_low") | F.isnotnull("normal_high"))
        )
        .groupBy(*_SERIES_KEYS, "collected_at")
        .agg(
            F.max(is_abnormal().cast("int")).alias("flagged"),
            F.max(_out_of_range_score()).alias("excess"),
            F.lit(1).alias("one"),
        )
        .withColumn("reading", F.struct("collected_at", "excess"))
    )
    history = with_running_aggregates(
        readings,
        by_local_time(_SERIES_KEYS, "collected_at"),
        earlier=(F.sum, "one"),
        earlier_flagged=(F.sum, "flagged"),
        earlier_excess=(F.sum, "excess"),
        last=(F.max, "reading"),
    )

    def smoothed_mean(sum_column: str) -> Column:
        return F.zeroifnull(F.col(sum_column) / (F.col("earlier") + 1))

    return history.select(
        *_SERIES_KEYS,
        "collected_at",
        (F.col("flagged") == 1).alias("abnormal"),
        smoothed_mean("earlier").alias("history_weight"),
        smoothed_mean("earlier_flagged").alias("flagged_share"),
        smoothed_mean("earlier_excess").alias("mean_excess"),
        F.zeroifnull("last.excess").alias("last_excess"),
    )


def predict_abnormal_results(
    tables: Tables, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the probability of an abnormal result and the actual outcome for each reading on or after `cutoff`.

    The model uses the test's abnormal rate by gender and age group, and the patient's previous results for the same
    test.
    """
    interactions = {
        f"test_and_{column}": F.concat_ws("|", "test_name", column)
        for column in ("gender", "age_group")
    }
    salt = Salt("collected_at", keys_like=tables[t.STG_LAB_RESULTS])
    df = materialize(
        with_patient_details(_build_reading_features(tables), tables, cutoff, salt)
    ).withColumns(interactions)
    is_train = day_of("collected_at") < cutoff
    features = [
        "test_name",
        *interactions,
        "history_weight",
        "flagged_share",
        "mean_excess",
        "last_excess",
    ]
    scored = predict_probability(
        df.filter(is_train), df.filter(~is_train), features, "abnormal"
    )
    return scored.select(*_SERIES_KEYS, "collected_at", "abnormal", "probability")
