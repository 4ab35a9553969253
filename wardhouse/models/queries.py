"""Build a single model from a folder of bronze tables, write it to a temporary warehouse and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models import history
from wardhouse.models import tables as t
from wardhouse.models.catalog import open_bronze
from wardhouse.models.terms import REPORTING_DATE
from wardhouse.sources.warehouse import Table, Warehouse


def _stored(
    spark: SparkSession, folder: str, model: Table, as_of: date = REPORTING_DATE
) -> DataFrame:
    return Warehouse.temporary(spark).replace(
        model, open_bronze(spark, folder, as_of)[model]
    )


def stg_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver patients table."""
    return _stored(spark, folder, t.STG_PATIENTS)


def stg_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver appointments table."""
    return _stored(spark, folder, t.STG_APPOINTMENTS)


def stg_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver lab results table."""
    return _stored(spark, folder, t.STG_LAB_RESULTS)


def dim_patients(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the gold patient dimension, with ages calculated for the year of `as_of`."""
    return _stored(spark, folder, t.DIM_PATIENTS, as_of)


def agg_monthly_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of monthly appointment metrics."""
    return _stored(spark, folder, t.MONTHLY_APPOINTMENTS)


def agg_lab_results_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of monthly metrics per lab test."""
    return _stored(spark, folder, t.MONTHLY_LAB_RESULTS)


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver patient history table (SCD Type 2)."""
    versions = history.patient_history(open_bronze(spark, folder)[t.PATIENTS])
    return Warehouse.temporary(spark).replace(t.PATIENT_HISTORY, versions)


def appointment_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the appointment change feed. It is a view over bronze and is not written to the warehouse."""
    return history.appointment_changes(open_bronze(spark, folder)[t.APPOINTMENTS])
