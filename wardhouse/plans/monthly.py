"""Incrementally refresh the monthly gold table by subtracting old appointment versions and adding new ones.

Distinct counts are not additive, so a state table tracks the appointment count per patient and month as signed deltas
that sum to the current count. A patient becomes active when that count rises above zero and inactive when it returns
to zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import MONEY_TOTAL_TYPE
from wardhouse.functions.dates import month_of
from wardhouse.functions.numbers import percent
from wardhouse.models import gold, terms
from wardhouse.models import tables as t
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.plans import merge
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft

_KEYS = ["month", "patient_id"]
_COUNTS = (
    "total_appointments",
    "completed",
    "cancelled",
    "no_shows",
    "active_patients",
)


def _count_per_patient(appointments: DataFrame, weight: Column) -> DataFrame:
    by_patient = appointments.groupBy(
        month_of("scheduled_at").alias("month"), "patient_id"
    )
    return by_patient.agg(F.sum(weight).alias("appointments"))


def _apply_patient_deltas(draft: Draft, signed_df: DataFrame) -> DataFrame:
    """Append per-patient appointment count deltas and return additive `active_patients` adjustments by `month`."""
    state_df = draft[t.MONTHLY_PATIENTS]
    if draft.patches(t.MONTHLY_PATIENTS):
        state_df = draft.replace(t.MONTHLY_PATIENTS, state_df)
    deltas = draft.append(
        t.MONTHLY_PATIENTS,
        _count_per_patient(signed_df, F.col("sign")).filter("appointments != 0"),
    )
    matched_df = lookup(
        state_df,
        deltas.withColumnRenamed("appointments", "step"),
        _KEYS,
        "inner",
        match_nulls=True,
    )
    previous_count = F.sum("appointments")
    active_delta = (previous_count + F.max("step") > 0).cast("long") - (
        previous_count > 0
    ).cast("long")
    # Count every delta as a new active patient, then correct for patients who already have state for that month.
    corrections = (
        matched_df.groupBy(*_KEYS)
        .agg((active_delta - 1).alias("active_patients"))
        .drop("patient_id")
    )
    return union_all(
        [corrections, deltas.select("month", F.lit(1).alias("active_patients"))]
    )


def _apply_monthly_deltas(draft: Draft, signed_df: DataFrame) -> None:
    sign = F.col("sign")
    row_deltas = signed_df.select(
        month_of("scheduled_at").alias("month"),
        sign.alias("total_appointments"),
        F.when(terms.is_completed(), sign).alias("completed"),
        F.when(terms.is_cancelled(), sign).alias("cancelled"),
        F.when(terms.is_no_show(), sign).alias("no_shows"),
        F.when(terms.is_completed(), sign * F.col("price_usd")).alias("revenue_usd"),
    )
    sum_rule = F.struct(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS],
        percent(F.zeroifnull(F.sum("no_shows")), F.sum("total_appointments")).alias(
            "no_show_rate_pct"
        ),
        F.zeroifnull(F.sum("revenue_usd")).cast(MONEY_TOTAL_TYPE).alias("revenue_usd"),
    )
    # Pre-aggregate to one row per month, because the merge sorts its input and reads it twice.
    by_month = union_all([row_deltas, _apply_patient_deltas(draft, signed_df)]).groupBy(
        "month"
    )
    totals = materialize(
        by_month.agg(*[F.sum(name).alias(name) for name in (*_COUNTS, "revenue_usd")])
    )
    monthly_deltas = union_all([draft[t.MONTHLY_APPOINTMENTS].limit(0), totals])
    resolved_df = merge.resolve(
        draft, t.MONTHLY_APPOINTMENTS, monthly_deltas, ["month"], sum_rule
    )
    changes = materialize(
        merge.filter_changes(resolved_df, F.col("after.total_appointments") > 0)
    )
    merge.apply_changes(draft, t.MONTHLY_APPOINTMENTS, ["month"], changes)


def refresh_months(draft: Draft, appointment_changes: DataFrame) -> None:
    """Propagate changes already applied to silver to the monthly gold table, deleting months that become empty.

    Only the first refresh after a full build reads silver. Later refreshes use only the change set.
    """
    signed_df = union_all(
        appointment_changes.filter(F.isnotnull(version)).select(
            f"{version}.*", F.lit(sign).alias("sign")
        )
        for version, sign in (("before", -1), ("after", 1))
    )
    if t.MONTHLY_APPOINTMENTS in draft and t.MONTHLY_PATIENTS in draft:
        _apply_monthly_deltas(draft, signed_df)
        return
    appointments = draft[t.STG_APPOINTMENTS]
    recomputed_df = gold.agg_monthly_appointments(appointments)

    def write_monthly_totals() -> None:
        if t.MONTHLY_APPOINTMENTS not in draft:
            merge.create(draft, t.MONTHLY_APPOINTMENTS, recomputed_df)
        elif months := merge.collect_months(signed_df, "scheduled_at"):
            is_affected = F.col("month").isin(months) | (
                F.isnull("month") & F.lit(None in months)
            )
            draft.replace_months(
                t.MONTHLY_APPOINTMENTS, months, recomputed_df.filter(is_affected)
            )

    def write_patient_counts() -> None:
        draft.replace(t.MONTHLY_PATIENTS, _count_per_patient(appointments, F.lit(1)))

    run_concurrently(draft.spark, write_monthly_totals, write_patient_counts)
