"""The gold layer: reporting tables built from silver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import rounded_mean
from wardhouse.functions.dates import age_in_years, month_of
from wardhouse.models import terms
from wardhouse.operators.frames import fill_zero


def dim_patients(
    patients: DataFrame, appointments: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per patient with age, appointment counts and lifetime revenue, excluding email and birth date.

    Appointments are aggregated before the join, so a hot key such as a shared account cannot skew it.
    """
    appointment_stats = appointments.groupBy("patient_id").agg(
        F.count("*").alias("total_appointments"),
        F.count_if(terms.is_completed()).alias("completed_appointments"),
        F.min("scheduled_at").alias("first_appointment_at"),
        F.max("scheduled_at").alias("last_appointment_at"),
        terms.revenue().alias("lifetime_revenue_usd"),
    )
    age = age_in_years("date_of_birth", as_of)
    patient_attributes = patients.select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "state",
        age.alias("age"),
        terms.age_group(age).alias("age_group"),
        "signup_at",
    )
    metric_cols = [
        "total_appointments",
        "completed_appointments",
        "lifetime_revenue_usd",
    ]
    return fill_zero(
        patient_attributes.join(appointment_stats, "patient_id", "left"), metric_cols
    )


def agg_monthly_appointments(appointments: DataFrame) -> DataFrame:
    """Aggregate volume, outcomes, revenue and exact active patient counts by month. Undated rows get a null month."""
    return appointments.groupBy(month_of("scheduled_at").alias("month")).agg(
        F.count("*").alias("total_appointments"),
        F.count_if(terms.is_completed()).alias("completed"),
        F.count_if(terms.is_cancelled()).alias("cancelled"),
        F.count_if(terms.is_no_show()).alias("no_shows"),
        terms.no_show_rate(),
        terms.revenue().alias("revenue_usd"),
        F.count_distinct("patient_id").alias("active_patients"),
    )


def agg_lab_results_by_test(results: DataFrame) -> DataFrame:
    """Aggregate result counts, mean value and abnormal rate by test, unit and month."""
    return results.groupBy(
        "test_name", "unit", month_of("collected_at").alias("month")
    ).agg(
        F.count("*").alias("total_results"),
        rounded_mean("result_value", 2).alias("avg_value"),
        *[
            F.count_if(F.col("result_flag") == flag).alias(f"{flag}_results")
            for flag in ("low", "high")
        ],
        terms.abnormal_rate(),
    )
