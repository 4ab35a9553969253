"""Appointment scheduling reports: no-shows, provider performance and double bookings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import money_sum, rate_pct
from wardhouse.functions.columns import all_not_null
from wardhouse.functions.dates import day_of, month_of
from wardhouse.functions.numbers import growth_pct, percent
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.operators.ranking import sample_per_group, with_rank
from wardhouse.operators.sequences import previous_period
from wardhouse.operators.temporal import asof_join, count_overlaps
from wardhouse.sources.warehouse import Tables


def no_show_by_type_and_time(tables: Tables) -> DataFrame:
    """Compute the no-show rate by appointment type, by weekday and by hour in a single scan of the appointments."""
    slot_counts = (
        tables[t.STG_APPOINTMENTS]
        .groupBy(
            "appointment_type",
            day_of("scheduled_at").alias("day"),
            F.hour("scheduled_at").alias("hour"),
        )
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(terms.is_no_show()).alias("no_shows"),
        )
        .withColumns(
            {
                "weekday": F.date_format("day", "EEEE"),
                "hour": F.lpad(F.col("hour").cast("string"), 2, "0"),
            }
        )
    )
    return (
        slot_counts.unpivot(
            ["appointments", "no_shows"],
            ["appointment_type", "weekday", "hour"],
            "dimension",
            "group_value",
        )
        .groupBy("dimension", "group_value")
        .agg(
            F.sum("appointments").alias("appointments"),
            F.sum("no_shows").alias("no_shows"),
        )
        .withColumn("no_show_rate_pct", percent("no_shows", "appointments"))
    )


def kpi_cube(tables: Tables) -> DataFrame:
    """Compute appointment KPIs for every combination of month, patient state and type, including all subtotals.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for type.

    Distinct patient counts are not additive, so a naive cube would shuffle every appointment eight times. Instead, each
    patient is counted only in their first cell at each level. These counts are additive, so only small totals are cubed.
    """

    def flag_first_cell(*partition_cols: str) -> Column:
        window = Window.partitionBy("patient_id", *partition_cols).orderBy(
            "month", "appointment_type"
        )
        return (F.row_number().over(window) == 1).cast("int")

    patient_cells = (
        tables[t.STG_APPOINTMENTS]
        .groupBy(
            "patient_id", month_of("scheduled_at").alias("month"), "appointment_type"
        )
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(terms.is_completed()).alias("completed"),
            F.count_if(terms.is_no_show()).alias("no_shows"),
            terms.revenue().alias("revenue_usd"),
        )
        # Each patient now has at most one row per month and type, so even a shared account cannot skew the join.
        .join(
            tables[t.STG_PATIENTS].select("patient_id", "state"), "patient_id", "left"
        )
        .withColumns({"in_cell": F.lit(1), "in_month": flag_first_cell("month")})
        .withColumns(
            {
                "in_all": flag_first_cell(),
                "in_type": flag_first_cell("appointment_type"),
            }
        )
        .drop("patient_id")
    )
    dimensions = ["month", "state", "appointment_type"]
    measures = patient_cells.drop(*dimensions).columns
    totals = patient_cells.groupBy(*dimensions).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
    patients_by_level = F.array(
        *map(F.sum, ["in_cell", "in_month", "in_type", "in_all"])
    )
    metrics = {
        "total_appointments": F.sum("appointments"),
        "completed": F.sum("completed"),
        "no_show_rate_pct": percent(F.sum("no_shows"), F.sum("appointments")),
        "revenue_usd": money_sum("revenue_usd"),
        "active_patients": patients_by_level[
            F.grouping("month") * 2 + F.grouping("appointment_type")
        ],
    }
    cube = totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return cube.select("rollup_level", *dimensions, *metrics)


def provider_monthly_scorecard(tables: Tables) -> DataFrame:
    """Compute each provider's monthly volume, no-show rate, visit duration, revenue, revenue growth and revenue rank."""
    monthly_metrics = (
        tables[t.STG_APPOINTMENTS]
        .filter(all_not_null("provider_name", "scheduled_at"))
        .groupBy("provider_name", month_of("scheduled_at").alias("month"))
        .agg(
            F.count("*").alias("total_appointments"),
            terms.no_show_rate(),
            terms.revenue().alias("revenue_usd"),
            F.count_distinct("patient_id").alias("active_patients"),
            F.avg(F.when(terms.is_completed(), F.col("duration_minutes"))).alias(
                "avg_minutes"
            ),
        )
    )
    growth = growth_pct(
        "revenue_usd", previous_period("revenue_usd", "month", ["provider_name"])
    )
    return with_rank(
        monthly_metrics.withColumn("growth_pct", growth),
        ["month"],
        "revenue_usd",
        "revenue_rank",
    )


def no_show_recovery(
    tables: Tables, recovery_window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count no-shows and cancellations followed by a visit within `recovery_window`, and sum revenue lost on the rest."""
    appointments = tables[t.STG_APPOINTMENTS]
    missed_appointments = appointments.filter(
        (terms.is_no_show() | terms.is_cancelled()) & F.isnotnull("scheduled_at")
    )
    visits = appointments.filter(terms.is_dated_visit()).select(
        "patient_id", F.col("scheduled_at").alias("visit_at")
    )
    is_recovered = F.coalesce(
        F.col("visit_at") - F.col("scheduled_at") <= F.lit(recovery_window),
        F.lit(False),
    )
    return (
        asof_join(
            missed_appointments,
            visits,
            ["patient_id"],
            "scheduled_at",
            "visit_at",
            forward=True,
            strict=True,
        )
        .groupBy(month_of("scheduled_at").alias("month"), "status")
        .agg(
            F.count("*").alias("misses"),
            F.count_if(is_recovered).alias("recovered"),
            rate_pct(is_recovered).alias("recovered_pct"),
            money_sum("price_usd", where=~is_recovered).alias("lost_revenue_usd"),
        )
    )


def provider_double_bookings(tables: Tables) -> DataFrame:
    """Return appointments that overlap another for the same provider. Cancelled appointments do not occupy a slot."""
    booked_slots = (
        tables[t.STG_APPOINTMENTS]
        .filter(terms.is_completed() | terms.is_no_show())
        .filter(all_not_null("provider_name", "scheduled_at", "duration_minutes"))
        .withColumn(
            "ends_at", F.timestamp_add("MINUTE", "duration_minutes", "scheduled_at")
        )
        .select("appointment_id", "provider_name", "scheduled_at", "ends_at")
    )
    overlap_counts = count_overlaps(
        booked_slots, ["provider_name"], "scheduled_at", "ends_at", "overlap_count"
    )
    return overlap_counts.filter(F.col("overlap_count") > 0)


def chart_review_sample(tables: Tables, size: int = 20, seed: int = 42) -> DataFrame:
    """Draw a reproducible sample of completed appointments, stratified by provider and weighted to estimate totals."""
    eligible = (
        tables[t.STG_APPOINTMENTS]
        .filter(terms.is_completed() & F.isnotnull("appointment_id"))
        .select("appointment_id", "provider_name", "patient_id", "scheduled_at")
    )
    return sample_per_group(eligible, ["provider_name"], "appointment_id", size, seed)
