"""Change history of patients and appointments across loads. Silver keeps only their latest versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import MONEY_TOTAL_TYPE
from wardhouse.functions.text import trim_spaces
from wardhouse.models.silver import clean_appointments, clean_patients
from wardhouse.operators.dedup import dedup_first
from wardhouse.operators.joins import Salt, lookup
from wardhouse.operators.sequences import (
    by_instant,
    with_previous,
    with_running_aggregates,
)
from wardhouse.sources.csv_files import INGESTED_AT


def _changed_columns(columns: Sequence[str]) -> Column:
    changed = [
        F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
        for name in sorted(columns)
    ]
    return F.concat_ws(",", *changed)


def _versions(cleaned: DataFrame, key: str) -> DataFrame:
    """Return the inserts and updates for each key, with the `previous` load's values and the `changed_columns`."""
    tracked_cols = [
        column for column in cleaned.columns if column not in (key, INGESTED_AT)
    ]
    deduplicated = dedup_first(cleaned.filter(F.isnotnull(key)), [key, INGESTED_AT])
    return (
        with_previous(
            deduplicated, by_instant([key], INGESTED_AT), tracked_cols, "previous"
        )
        .withColumn("changed_columns", _changed_columns(tracked_cols))
        .filter(F.isnull("previous") | (F.col("changed_columns") != ""))
    )


def get_first_load_times(patients: DataFrame) -> DataFrame:
    """Return each `patient_id` in the raw rows with its earliest ingestion time as `patient_loaded_at`."""
    valid_patients = clean_patients(patients).filter(F.isnotnull("patient_id"))
    return valid_patients.groupBy("patient_id").agg(
        F.min(INGESTED_AT).alias("patient_loaded_at")
    )


def patient_versions(patients: DataFrame) -> DataFrame:
    """Return one cleaned row per patient insert or update, with its ingestion time as `valid_from`."""
    versions = _versions(clean_patients(patients), "patient_id")
    return versions.drop("previous", "changed_columns").withColumnRenamed(
        INGESTED_AT, "valid_from"
    )


def patient_history(patients: DataFrame) -> DataFrame:
    """Build the SCD Type 2 patient dimension, with a version number and validity period for each version.

    An unchanged export does not create a new version, but reverting to earlier values does.
    """
    versions = patient_versions(patients)
    oldest_first = by_instant(["patient_id"], "valid_from")
    newest_first = by_instant(["patient_id"], "valid_from", descending=True)
    numbered = with_running_aggregates(
        versions.withColumn("one", F.lit(1)), oldest_first, older=(F.sum, "one")
    )
    return with_previous(numbered, newest_first, ["valid_from"], "newer").select(
        "patient_id",
        (F.zeroifnull("older") + 1).cast("int").alias("version_no"),
        *versions.drop("patient_id").columns,
        F.col("newer.valid_from").alias("valid_to"),
        F.isnull("newer").alias("is_current"),
    )


def appointment_changes(appointments: DataFrame) -> DataFrame:
    """Return every update a later load made to an appointment, with the resulting change in revenue."""

    def revenue(status_col: str, price_col: str) -> Column:
        return F.coalesce(
            F.when(F.col(status_col) == "completed", F.col(price_col)), F.lit(0)
        )

    # Few appointments are ever reloaded. Identify them from just the key and ingestion time to skip processing the rest.
    keyed = appointments.withColumn("key", trim_spaces("appointment_id"))
    reload_flags = keyed.groupBy("key").agg(
        (F.min(INGESTED_AT) < F.max(INGESTED_AT)).alias("reloaded")
    )
    reloaded = lookup(
        keyed, reload_flags.filter("reloaded"), ["key"], "left_semi", salt=Salt()
    )
    updates = _versions(clean_appointments(reloaded), "appointment_id").filter(
        F.isnotnull("previous")
    )
    revenue_change = revenue("status", "price_usd") - revenue(
        "previous.status", "previous.price_usd"
    )
    return updates.select(
        "appointment_id",
        F.col(INGESTED_AT).alias("changed_at"),
        "changed_columns",
        F.col("previous.status").alias("old_status"),
        F.col("status").alias("new_status"),
        revenue_change.cast(MONEY_TOTAL_TYPE).alias("revenue_change_usd"),
    )
