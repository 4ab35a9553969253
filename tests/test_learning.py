"""Test the ML models for holdout accuracy, target leakage and cold-start handling."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_clinic_tables
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.learning.classifier import DEFAULT_CUTOFF
from wardhouse.learning.demand import DEFAULT_START, forecast_demand
from wardhouse.learning.durations import impute_durations
from wardhouse.learning.lab_risk import predict_abnormal_results
from wardhouse.learning.no_shows import predict_no_shows
from wardhouse.learning.segments import segment_patients
from wardhouse.models import tables as t
from wardhouse.models.catalog import open_bronze, materialize_models


@pytest.fixture(scope="module")
def tables(spark, sample_data) -> dict:
    return dict(
        materialize_models(
            spark, open_bronze(spark, str(sample_data / "sf0.01"))
        ).snapshot()
    )


def overwrite_values_from_date(
    tables: dict, table, time_col: str, start: date, **values
) -> dict:
    """Return a copy of `tables` with the given columns of `table` overwritten for rows on or after `start`."""
    on_or_after_start = F.col(time_col).cast("date") >= start
    overrides = {
        name: F.when(on_or_after_start, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return tables | {table: tables[table].withColumns(overrides)}


def assert_predictive(labels: pd.Series, probabilities: pd.Series) -> None:
    positives = labels.sum()
    negatives = (~labels).sum()
    area_under_roc = (
        probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert probabilities.between(0, 1).all()
    assert area_under_roc >= 0.6
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.04)


def test_predicts_no_shows_without_target_leakage(tables):
    scored = predict_no_shows(tables).toArrow()
    assert_predictive(scored["no_show"].to_pandas(), scored["probability"].to_pandas())
    all_no_show = {
        "status": F.when(F.isnotnull("status"), "no_show"),
        "price_usd": 0,
        "duration_minutes": 1,
    }
    masked = overwrite_values_from_date(
        tables, t.STG_APPOINTMENTS, "scheduled_at", DEFAULT_CUTOFF, **all_no_show
    )
    assert_rows_equal(
        predict_no_shows(masked).drop("no_show"), scored.drop_columns("no_show")
    )


def test_predicts_abnormal_results_from_prior_results_only(tables):
    scored_df = predict_abnormal_results(tables)
    scored_pdf = scored_df.toArrow().to_pandas()
    assert_predictive(scored_pdf.abnormal, scored_pdf.probability)

    def get_first_predictions(df):
        return df.groupBy("patient_id", "test_name").agg(
            F.min_by("probability", "collected_at")
        )

    all_high = {"result_flag": "high", "result_value": 1e6}
    masked = overwrite_values_from_date(
        tables, t.STG_LAB_RESULTS, "collected_at", DEFAULT_CUTOFF, **all_high
    )
    assert_rows_equal(
        get_first_predictions(predict_abnormal_results(masked)),
        get_first_predictions(scored_df),
    )


def test_duration_imputation_beats_median_baseline_without_leakage(tables):
    imputed_df = impute_durations(tables)
    schedule_df = tables[t.STG_APPOINTMENTS].select("appointment_id", "scheduled_at")
    visits = imputed_df.join(schedule_df, "appointment_id").toArrow().to_pandas()
    assert (
        visits.filled_minutes
        == visits.duration_minutes.fillna(visits.predicted_minutes)
    ).all()
    observed = visits[~visits.imputed]
    cutoff = pd.Timestamp(DEFAULT_CUTOFF)
    train = observed[observed.scheduled_at < cutoff]
    holdout = observed[observed.scheduled_at >= cutoff]
    mae = (holdout.duration_minutes - holdout.predicted_minutes).abs().mean()
    assert (
        mae
        <= 0.7
        * (holdout.duration_minutes - train.duration_minutes.median()).abs().mean()
    )

    masked = overwrite_values_from_date(
        tables, t.STG_APPOINTMENTS, "scheduled_at", DEFAULT_CUTOFF, duration_minutes=999
    )
    columns = ["appointment_id", "predicted_minutes"]
    assert_rows_equal(
        impute_durations(masked).select(*columns), imputed_df.select(*columns)
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(tables):
    daily_df = (
        tables[t.STG_APPOINTMENTS]
        .groupBy("appointment_type", F.col("scheduled_at").cast("date"))
        .count()
    )
    counts = {
        (appointment_type, day): count
        for appointment_type, day, count in to_tuples(daily_df)
    }
    forecast_df = forecast_demand(tables)
    error = naive_error = 0
    for appointment_type, day, actual, predicted in to_tuples(forecast_df):
        assert actual == counts.get((appointment_type, day), 0)
        error += abs(actual - predicted)
        naive_error += abs(
            actual
            - counts.get(
                (appointment_type, DEFAULT_START + timedelta(day.weekday() - 7)), 0
            )
        )
    assert error < naive_error

    masked = overwrite_values_from_date(
        tables,
        t.STG_APPOINTMENTS,
        "scheduled_at",
        DEFAULT_START,
        appointment_type="new",
    )
    assert_rows_equal(
        forecast_demand(masked).drop("actual"), forecast_df.drop("actual")
    )


def test_segments_are_compact_and_numbered_by_revenue(tables):
    patients = segment_patients(tables).toArrow().to_pandas()
    features = patients.drop(columns=["patient_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(patients.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.log_revenue.is_monotonic_decreasing
    assert (distances.argmin(axis=1) == patients.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(patients)), patients.segment].sum() <= scaled.size / 2
    )


@pytest.mark.parametrize(
    "history", [[], ["2024-01-10"]], ids=["no history", "one row of history"]
)
def test_cold_start_returns_valid_predictions(spark, history):
    times = [*history, "2025-12-10"]
    minimal_tables = make_clinic_tables(
        spark,
        patients=[{"date_of_birth": None}],
        appointments=[
            {"appointment_id": time, "scheduled_at": time, "provider_name": None}
            for time in times
        ],
        lab_results=[{"collected_at": time, "result_value": "NaN"} for time in times],
        lab_reference_ranges=[{}],
    )
    for predict in (predict_no_shows, predict_abnormal_results):
        assert 0 <= predict(minimal_tables).first().probability <= 1
    assert impute_durations(minimal_tables).first().predicted_minutes > 0
    assert [row[-1] >= 0 for row in to_tuples(forecast_demand(minimal_tables))] == [
        True
    ] * 28 * len(history)
    assert segment_patients(minimal_tables).first().segment == 0
