"""Impute visit durations discarded during cleaning so that provider time can be totalled."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import day_of
from wardhouse.learning.classifier import DEFAULT_CUTOFF, with_patient_details
from wardhouse.models import tables as t
from wardhouse.models.terms import is_completed
from wardhouse.operators.joins import Salt, lookup
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

# Factors in fitting order, mapped to their shrinkage: the visit count at which half the measured effect is applied.
_FACTORS = {"appointment_type": 0.5, "age_group": 20, "provider_name": 2}

# Limit the influence of outliers by clipping each duration to within this factor of its expected value.
_MAX_INFLUENCE = 4
_DEFAULT_DURATION_MINUTES = 20


def impute_durations(tables: Tables, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict a duration for every completed appointment and use it to fill missing durations.

    The prediction is the geometric mean duration times one multiplier each for appointment type, patient age group
    and provider. Each is fitted as a group mean of the residuals from the previous factors, on visits before `cutoff`.
    """
    completed = tables[t.STG_APPOINTMENTS].filter(is_completed())
    completed = with_patient_details(completed, tables, cutoff, Salt("appointment_id"))
    observed = F.when(day_of("scheduled_at") < cutoff, F.log("duration_minutes"))
    visits = materialize(
        completed.select(
            "appointment_id", "duration_minutes", *_FACTORS, observed.alias("observed")
        )
    )

    log_baseline = visits.agg(
        F.coalesce(F.avg("observed"), F.lit(math.log(_DEFAULT_DURATION_MINUTES)))
    ).first()[0]
    visits = visits.withColumn("expected", F.lit(log_baseline))
    max_residual = F.lit(math.log(_MAX_INFLUENCE))
    clipped_residual = F.greatest(
        -max_residual, F.least(max_residual, F.col("observed") - F.col("expected"))
    )
    for factor, shrinkage in _FACTORS.items():
        effect = F.sum(clipped_residual) / (F.count("*") + shrinkage)
        effects = materialize(
            visits.filter(F.isnotnull("observed"))
            .groupBy(factor)
            .agg(effect.alias("effect"))
        )
        visits = lookup(
            visits, effects, [factor], match_nulls=True, salt=Salt("appointment_id")
        )
        visits = visits.withColumn(
            "expected", F.col("expected") + F.zeroifnull("effect")
        ).drop("effect")

    return visits.select(
        "appointment_id",
        "duration_minutes",
        F.exp("expected").alias("predicted_minutes"),
        F.coalesce(F.col("duration_minutes").cast("double"), F.exp("expected")).alias(
            "filled_minutes"
        ),
        F.isnull("duration_minutes").alias("imputed"),
    )
