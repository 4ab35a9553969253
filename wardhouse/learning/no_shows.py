"""Predict appointment no-shows so that reminders can be targeted."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.functions.dates import day_of
from wardhouse.learning.classifier import (
    DEFAULT_CUTOFF,
    predict_probability,
    with_patient_details,
)
from wardhouse.models import tables as t
from wardhouse.models.terms import is_no_show
from wardhouse.operators.joins import Salt, lookup
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

# Appointment count at which a patient's or provider's own no-show rate has the same weight as the clinic average.
_SMOOTHING_WEIGHTS = {"patient_id": 10, "provider_name": 200}


def _aggregate_history(df: DataFrame, key: str) -> DataFrame:
    """Count past appointments and no-shows for each value of `key`."""
    no_show_count = F.count_if(F.col("is_past") & F.col("no_show"))
    return df.groupBy(key).agg(
        F.count_if("is_past").alias(f"{key}_seen"), no_show_count.alias(f"{key}_missed")
    )


def _target_encode(key: str, base_rate: float) -> Column:
    """Return `<key>_record`: the key's smoothed no-show rate minus `base_rate`, using `_aggregate_history` counts.

    Training rows use leave-one-out encoding to prevent target leakage.
    """
    self_count = F.col("is_past").cast("int")
    total = F.col(f"{key}_seen") - self_count
    no_shows = F.col(f"{key}_missed") - self_count * F.col("no_show").cast("int")
    return F.zeroifnull(
        (no_shows - total * base_rate) / (total + _SMOOTHING_WEIGHTS[key])
    ).alias(f"{key}_record")


def predict_no_shows(tables: Tables, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the no-show probability and the actual outcome for each appointment on or after `cutoff`.

    Features are the appointment's type, weekday and hour, the patient's age group and gender, and the patient's and
    provider's no-show history before the cutoff.
    """
    valid_appointments = tables[t.STG_APPOINTMENTS].filter(
        all_not_null("appointment_id", "scheduled_at", "status")
    )
    appointments = valid_appointments.select(
        "appointment_id",
        *_SMOOTHING_WEIGHTS,
        "appointment_type",
        F.dayname(day_of("scheduled_at")).alias("weekday"),
        F.hour("scheduled_at").cast("string").alias("hour"),
        is_no_show().alias("no_show"),
        (day_of("scheduled_at") < cutoff).alias("is_past"),
    )
    appointments = materialize(appointments)
    salt = Salt("appointment_id")
    # Combine demographics and history per patient first, so that joining both shuffles the appointments only once.
    patients = materialize(
        with_patient_details(
            _aggregate_history(appointments, "patient_id"), tables, cutoff
        )
    )
    df = materialize(
        lookup(appointments, patients, ["patient_id"], "inner", salt=salt).drop(
            "patient_id"
        )
    )
    base_rate = (
        df.filter("is_past").agg(F.avg(F.col("no_show").cast("double"))).first()[0]
        or 0.0
    )
    df = lookup(
        df,
        materialize(_aggregate_history(df, "provider_name")),
        ["provider_name"],
        salt=salt,
    )
    df = df.select("*", *[_target_encode(key, base_rate) for key in _SMOOTHING_WEIGHTS])

    features = [
        "appointment_type",
        "weekday",
        "hour",
        "gender",
        "age_group",
        *[f"{k}_record" for k in _SMOOTHING_WEIGHTS],
    ]
    scored = predict_probability(
        df.filter("is_past"), df.filter(~F.col("is_past")), features, "no_show"
    )
    return scored.select("appointment_id", "no_show", "probability")
