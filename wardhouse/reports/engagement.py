"""Patient engagement and retention reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import money_sum
from wardhouse.functions.columns import all_not_null
from wardhouse.functions.dates import day_of, days_between, month_of
from wardhouse.functions.numbers import percent
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.operators.joins import Salt, lookup
from wardhouse.operators.temporal import sessionize, rolling_distinct
from wardhouse.sources.warehouse import Table, Tables

ACTIVITY_SKETCHES = Table("gold", "monthly_activity_sketches")

# 2**15 registers take 16 KiB and give a standard error of 0.6 percent.
_SKETCH_BITS = 15


def _signups(tables: Tables) -> DataFrame:
    return (
        tables[t.STG_PATIENTS]
        .filter(all_not_null("patient_id", "signup_at"))
        .select("patient_id", "signup_at")
    )


def signup_cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention and cumulative revenue for each signup cohort, based on completed visits."""
    cohorts = _signups(tables).select(
        "patient_id", month_of("signup_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    patient_months = (
        tables[t.STG_APPOINTMENTS]
        .filter(terms.is_dated_visit())
        .groupBy("patient_id", month_of("scheduled_at").alias("month"))
        .agg(F.sum("price_usd").alias("paid"))
    )
    cohort_activity = (
        lookup(patient_months, cohorts, ["patient_id"], "inner")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_patients"), money_sum("paid").alias("paid"))
    )
    return lookup(cohort_activity, cohort_sizes, ["cohort_month"], "inner").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_patients",
        percent("active_patients", "cohort_size").alias("retention_pct"),
        F.sum("paid")
        .over(Window.partitionBy("cohort_month").orderBy("month"))
        .alias("cumulative_revenue_usd"),
    )


def signup_funnel(tables: Tables) -> DataFrame:
    """Count the patients per signup month who booked, completed a visit, and returned on a later day."""
    signups = _signups(tables)
    visit_day = F.when(terms.is_completed(), day_of("scheduled_at"))
    signup_month = month_of("signup_at").alias("signup_month")
    funnel_metrics = (
        lookup(
            tables[t.STG_APPOINTMENTS],
            signups,
            ["patient_id"],
            "inner",
            salt=Salt("appointment_id"),
        )
        .filter(F.col("scheduled_at") >= F.col("signup_at"))
        .groupBy("patient_id", "signup_at")
        .agg(
            F.min(visit_day).alias("first_visit"), F.max(visit_day).alias("last_visit")
        )
        .groupBy(signup_month)
        .agg(
            F.count("*").alias("booked"),
            F.count("first_visit").alias("visited"),
            F.count_if(F.col("last_visit") > F.col("first_visit")).alias("came_back"),
            F.avg(days_between("signup_at", "first_visit")).alias("avg_days_to_visit"),
        )
    )
    monthly_signups = signups.groupBy(signup_month).agg(F.count("*").alias("signed_up"))
    return monthly_signups.join(funnel_metrics, "signup_month", "left").fillna(
        0, ["booked", "visited", "came_back"]
    )


def rolling_active_patients(tables: Tables) -> DataFrame:
    """Compute exact distinct counts of patients with an appointment over trailing 1-, 7- and 30-day windows."""
    activity = tables[t.STG_APPOINTMENTS].select(
        "patient_id", day_of("scheduled_at").alias("activity_date")
    )
    return rolling_distinct(
        activity,
        "patient_id",
        "activity_date",
        {f"active_{days}d": days for days in (1, 7, 30)},
    )


def care_episodes(tables: Tables, max_gap: timedelta = timedelta(days=30)) -> DataFrame:
    """Sessionize each patient's completed visits into episodes, splitting on gaps longer than `max_gap`."""
    visits = tables[t.STG_APPOINTMENTS].filter(terms.is_dated_visit())
    sessionized = sessionize(
        visits, ["patient_id"], "scheduled_at", max_gap, "episode_no"
    )
    return sessionized.groupBy("patient_id", "episode_no").agg(
        F.min("scheduled_at").alias("started_at"),
        F.max("scheduled_at").alias("ended_at"),
        F.count("*").alias("visits"),
        F.count_distinct("provider_name").alias("providers"),
        money_sum("price_usd").alias("revenue_usd"),
    )


def activity_sketches(tables: Tables) -> DataFrame:
    """Compute the appointment count and a mergeable HyperLogLog sketch of patient IDs per state and month."""
    appointments = tables[t.STG_APPOINTMENTS].filter(F.isnotnull("scheduled_at"))
    patient_months = appointments.groupBy(
        "patient_id", month_of("scheduled_at").alias("month")
    ).count()
    with_state = lookup(
        patient_months,
        tables[t.STG_PATIENTS].select("patient_id", "state"),
        ["patient_id"],
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("patient_id"), _SKETCH_BITS)
    return with_state.groupBy("state", "month").agg(
        F.sum("count").alias("appointments"), sketch.alias("patients")
    )


def estimate_active_patients(sketches: DataFrame) -> DataFrame:
    """Estimate active patients per state by month, quarter and year, using only the `activity_sketches` output."""

    def build_period(grain: str) -> Column:
        return F.struct(
            F.lit(grain).alias("period_kind"),
            F.trunc("month", grain).alias("period_start"),
        )

    period_sketches = sketches.select(
        "*", F.inline(F.array(*map(build_period, ("month", "quarter", "year"))))
    )
    return period_sketches.groupBy("state", "period_kind", "period_start").agg(
        F.sum("appointments").alias("appointments"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("active_patients"),
    )
