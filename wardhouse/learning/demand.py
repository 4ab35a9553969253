"""Forecast daily appointment volume by type for staff planning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import day_of
from wardhouse.models import tables as t
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

DEFAULT_START = date(2025, 12, 1)

# Weekly exponential decay factors: level weights decay over months, day-of-week seasonality weights over years.
_LEVEL_DECAY = 0.85
_SEASONALITY_DECAY = 0.98

# Appointment count at which a type's own seasonality has the same weight as the clinic-wide prior.
_SEASONALITY_PRIOR_WEIGHT = 500


def forecast_demand(
    tables: Tables, start: date = DEFAULT_START, days: int = 28
) -> DataFrame:
    """Return daily `forecast` and `actual` appointment counts over the next `days` for each type seen before `start`.

    The forecast is the type's exponentially smoothed weekly level multiplied by its day-of-week share.
    """
    daily_counts = materialize(
        tables[t.STG_APPOINTMENTS]
        .groupBy("appointment_type", day_of("scheduled_at").alias("forecast_date"))
        .agg(F.count("*").alias("actual"))
    )
    history = daily_counts.filter(F.col("forecast_date") < start)
    weekday = F.weekday("forecast_date")
    weeks_ago = F.floor((F.datediff(F.lit(start), "forecast_date") - 1) / 7)
    decayed_count = F.col("actual") * F.pow(_SEASONALITY_DECAY, weeks_ago)
    weekday_counts = F.array(
        *[
            F.zeroifnull(F.sum(F.when(weekday == day, decayed_count)))
            for day in range(7)
        ]
    )

    clinic_counts, num_weeks = history.agg(
        weekday_counts, F.zeroifnull(F.max(weeks_ago)) + 1
    ).first()
    prior_shares = F.lit([count / (sum(clinic_counts) or 1) for count in clinic_counts])
    total_weight = (1 - _LEVEL_DECAY**num_weeks) / (1 - _LEVEL_DECAY)

    type_stats = history.groupBy("appointment_type").agg(
        (F.sum(F.col("actual") * F.pow(_LEVEL_DECAY, weeks_ago)) / total_weight).alias(
            "weekly_level"
        ),
        weekday_counts.alias("own_week"),
        F.sum(decayed_count).alias("seen"),
    )
    weekday_share = (
        F.col("own_week")[weekday] + prior_shares[weekday] * _SEASONALITY_PRIOR_WEIGHT
    ) / (F.col("seen") + _SEASONALITY_PRIOR_WEIGHT)
    horizon = type_stats.withColumn(
        "forecast_date",
        F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))),
    )
    return lookup(
        horizon, daily_counts, ["appointment_type", "forecast_date"], match_nulls=True
    ).select(
        "appointment_type",
        "forecast_date",
        F.zeroifnull("actual").alias("actual"),
        (F.col("weekly_level") * weekday_share).alias("forecast"),
    )
