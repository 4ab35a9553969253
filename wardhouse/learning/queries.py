"""Entry points that run each model with its default dates on a folder of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.learning.demand import forecast_demand
from wardhouse.learning.durations import impute_durations
from wardhouse.learning.lab_risk import predict_abnormal_results
from wardhouse.learning.no_shows import predict_no_shows
from wardhouse.learning.segments import segment_patients
from wardhouse.models.catalog import open_bronze


def no_show_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the no-show probability of each appointment."""
    return predict_no_shows(open_bronze(spark, folder))


def abnormal_lab_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each lab reading is abnormal."""
    return predict_abnormal_results(open_bronze(spark, folder))


def duration_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing or invalid visit durations."""
    return impute_durations(open_bronze(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily appointment counts by type for the next four weeks."""
    return forecast_demand(open_bronze(spark, folder))


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into five segments."""
    return segment_patients(open_bronze(spark, folder))
