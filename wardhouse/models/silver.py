"""The silver layer: raw bronze strings parsed into typed, standardised rows.

The `clean_*` functions are row-level transformations that drop no rows, so they work for both batch and streaming.
Their column order matters: it breaks ties between versions with the same ingestion time. Columns in `passthrough` are
appended unchanged from the raw row.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName
from wardhouse.functions.numbers import flag_range
from wardhouse.functions.parsing import (
    parse_date,
    parse_double,
    parse_money,
    parse_positive_int,
    parse_timestamp,
)
from wardhouse.functions.text import (
    capitalize_name,
    normalize_code,
    normalize_email,
    trim_spaces,
)
from wardhouse.models.terms import (
    BIRTH_DATE_FORMATS,
    standardize_gender,
    standardize_status,
)
from wardhouse.operators.dedup import dedup_latest, latest_row
from wardhouse.operators.frames import trim_columns
from wardhouse.operators.joins import drop_few_orphans, lookup
from wardhouse.sources.csv_files import INGESTED_AT


# Cached because building these expressions takes hundreds of JVM calls, which a stream would repeat every micro-batch.
@cache
def _patient_columns() -> tuple[Column, ...]:
    return (
        trim_spaces("patient_id").alias("patient_id"),
        capitalize_name("first_name").alias("first_name"),
        capitalize_name("last_name").alias("last_name"),
        standardize_gender("gender").alias("gender"),
        parse_date("date_of_birth", BIRTH_DATE_FORMATS).alias("date_of_birth"),
        normalize_code("state").alias("state"),
        normalize_email("email").alias("email"),
        parse_timestamp("signup_at").alias("signup_at"),
    )


@cache
def _appointment_columns() -> tuple[Column, ...]:
    string_cols = ("appointment_id", "patient_id", "provider_name", "appointment_type")
    return (
        *[trim_spaces(column).alias(column) for column in string_cols],
        parse_timestamp("scheduled_at").alias("scheduled_at"),
        standardize_status("status").alias("status"),
        parse_positive_int("duration_minutes").alias("duration_minutes"),
        parse_money("price_usd").alias("price_usd"),
    )


def clean_patients(patients: DataFrame, *passthrough: ColumnOrName) -> DataFrame:
    """Parse and standardise raw patient rows."""
    return patients.select(*_patient_columns(), INGESTED_AT, *passthrough)


def clean_appointments(
    appointments: DataFrame, *passthrough: ColumnOrName
) -> DataFrame:
    """Parse and standardise raw appointment rows."""
    return appointments.select(*_appointment_columns(), INGESTED_AT, *passthrough)


def clean_lab_results(lab_results: DataFrame, *passthrough: ColumnOrName) -> DataFrame:
    """Parse raw lab results. Non-numeric result values become null."""
    return trim_columns(
        lab_results, ["result_id", "patient_id", "test_name", "unit"]
    ).select(
        "result_id",
        "patient_id",
        "test_name",
        parse_double("result_value").alias("result_value"),
        "unit",
        parse_timestamp("collected_at").alias("collected_at"),
        *passthrough,
    )


def clean_ranges(ranges: DataFrame, *passthrough: ColumnOrName) -> DataFrame:
    """Parse the bounds of each test's normal range as doubles. Test names are left unchanged."""
    bounds = [
        parse_double(bound).alias(bound) for bound in ("normal_low", "normal_high")
    ]
    return ranges.select("test_name", *bounds, *passthrough)


def flag_results(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join bounds from the raw `ranges` and add `result_flag`. Units are ignored; tests with no range are normal."""
    with_ranges = lookup(results, clean_ranges(ranges), ["test_name"])
    return with_ranges.withColumn(
        "result_flag", flag_range("result_value", "normal_low", "normal_high")
    )


def stg_patients(patients: DataFrame) -> DataFrame:
    """Return the latest cleaned row per patient, by ingestion time.

    Deduplicating with an aggregate allows column pruning, so the many id-only queries skip cleaning the other columns.
    """
    cleaned = clean_patients(patients)
    attribute_cols = cleaned.drop("patient_id").columns
    latest = cleaned.groupBy("patient_id").agg(
        latest_row(attribute_cols, INGESTED_AT).alias("latest")
    )
    return latest.select(
        "patient_id", *[f"latest.{column}" for column in attribute_cols]
    )


def get_latest_appointments(appointments: DataFrame) -> DataFrame:
    """Return the latest cleaned row per appointment, by ingestion time, including those with unknown patients."""
    return dedup_latest(
        clean_appointments(appointments), ["appointment_id"], INGESTED_AT
    )


def stg_appointments(appointments: DataFrame, known_patients: DataFrame) -> DataFrame:
    """Return the latest cleaned row per appointment, dropping those with unknown patients.

    Deduplication runs before orphans are dropped, so an older version never replaces an orphaned latest version.
    """
    latest = get_latest_appointments(appointments)
    versions = clean_appointments(appointments)
    return drop_few_orphans(
        latest, known_patients, "patient_id", versions, spread_by="appointment_id"
    )


def stg_lab_results(
    lab_results: DataFrame, ranges: DataFrame, *passthrough: ColumnOrName
) -> DataFrame:
    """Return numeric lab results flagged against their normal ranges. Duplicates and unknown patients are kept."""
    return flag_results(
        clean_lab_results(lab_results, *passthrough).filter(
            F.isnotnull("result_value")
        ),
        ranges,
    )
