"""Finance reports: revenue breakdowns and restatements of closed months caused by late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import MONEY_TOTAL_TYPE, money_sum
from wardhouse.functions.dates import day_of, month_of, utc_clock
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.models.history import get_first_load_times
from wardhouse.models.silver import clean_appointments, clean_patients
from wardhouse.operators.dedup import dedup_first, dedup_latest
from wardhouse.operators.joins import Salt, lookup
from wardhouse.operators.ranking import split_into_tiers
from wardhouse.operators.temporal import asof_join
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables


def revenue_deciles(tables: Tables) -> DataFrame:
    """Compute lifetime revenue and its cumulative share by patient decile, starting with the highest-paying."""
    revenue_col = "lifetime_revenue_usd"
    deciles = (
        split_into_tiers(tables[t.DIM_PATIENTS], revenue_col, 10)
        .groupBy(F.col("tier").alias("decile"))
        .agg(
            F.sum("members").alias("patients"),
            F.min(revenue_col).alias("min_revenue_usd"),
            F.max(revenue_col).alias("max_revenue_usd"),
            money_sum(F.col(revenue_col) * F.col("members")).alias("revenue_usd"),
        )
    )
    running_total, total = (
        F.sum("revenue_usd").over(w)
        for w in (Window.orderBy("decile"), Window.partitionBy())
    )
    cumulative_share = F.try_divide(
        (running_total * 100).cast("double"), total.cast("double")
    )
    return deciles.withColumn("cumulative_share_pct", cumulative_share)


def revenue_by_state_at_visit(tables: Tables) -> DataFrame:
    """Compute monthly revenue by patient state as of each visit. Visits before any record use the earliest state."""
    versions = dedup_first(
        clean_patients(tables[t.PATIENTS]), ["patient_id", INGESTED_AT]
    )
    state_history = materialize(
        versions.select(
            "patient_id", utc_clock(INGESTED_AT).alias("recorded_at"), "state"
        )
    )
    first_and_current_states = state_history.groupBy("patient_id").agg(
        F.min_by("state", "recorded_at").alias("first_state"),
        F.max_by("state", "recorded_at").alias("current_state"),
    )
    visits = tables[t.STG_APPOINTMENTS].filter(terms.is_dated_visit())
    with_state = asof_join(
        visits, state_history, ["patient_id"], "scheduled_at", "recorded_at"
    )
    return (
        lookup(
            with_state,
            first_and_current_states,
            ["patient_id"],
            salt=Salt("scheduled_at", keys_like=visits),
        )
        .withColumn("state", F.nvl2("recorded_at", "state", "first_state"))
        .groupBy("state", month_of("scheduled_at").alias("month"))
        .agg(
            F.count("*").alias("visits"),
            money_sum("price_usd").alias("revenue_usd"),
            F.count_if(~F.equal_null("state", "current_state")).alias("moved_visits"),
        )
    )


def monthly_restatement(tables: Tables, closing_day: int = 6) -> DataFrame:
    """Compare each month's totals at close with its final totals after late-arriving rows and corrections.

    A month closes at 00:00 UTC on `closing_day` of the following month. To avoid rebuilding silver for every close,
    each appointment version gets a validity interval covering the closes at which it was current.
    """

    def get_close_month(loaded_at_col: str) -> Column:
        return month_of(F.date_sub(day_of(utc_clock(loaded_at_col)), closing_day - 1))

    # Deduplicate to one version per appointment and close, so each window partition has at most one row per month.
    cleaned = clean_appointments(
        tables[t.APPOINTMENTS], get_close_month(INGESTED_AT).alias("current_from")
    )
    versions = dedup_latest(
        cleaned, ["appointment_id", "current_from"], INGESTED_AT
    ).withColumn(
        "replaced_from",
        F.lead("current_from").over(
            Window.partitionBy("appointment_id").orderBy("current_from")
        ),
    )
    first_load_times = get_first_load_times(tables[t.PATIENTS])
    month = month_of("scheduled_at")
    is_latest = F.isnull("replaced_from")
    is_known_at_close = (
        F.greatest("current_from", get_close_month("patient_loaded_at")) <= month
    )
    is_current_at_close = is_known_at_close & (
        is_latest | (month < F.col("replaced_from"))
    )
    return (
        lookup(
            versions,
            first_load_times,
            ["patient_id"],
            "inner",
            salt=Salt("appointment_id", keys_like=cleaned),
        )
        .filter(F.isnotnull("scheduled_at") & (is_latest | is_current_at_close))
        .groupBy(month.alias("month"))
        .agg(
            F.count_if(is_current_at_close).alias("appointments_at_close"),
            F.count_if(is_latest).alias("appointments_final"),
            money_sum(
                "price_usd", where=is_current_at_close & terms.is_completed()
            ).alias("revenue_at_close"),
            money_sum("price_usd", where=is_latest & terms.is_completed()).alias(
                "revenue_final"
            ),
        )
        .withColumn(
            "revenue_change",
            (F.col("revenue_final") - F.col("revenue_at_close")).cast(MONEY_TOTAL_TYPE),
        )
    )
