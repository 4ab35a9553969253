"""Clinical reports on lab results: follow-up, trends and value distributions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.functions.dates import days_between, month_of
from wardhouse.functions.numbers import is_finite
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.operators.dedup import dedup_first
from wardhouse.operators.frames import fill_zero
from wardhouse.operators.joins import Salt, lookup
from wardhouse.operators.outliers import trim_outliers
from wardhouse.operators.sequences import by_local_time, with_previous
from wardhouse.operators.statistics import distribution, exact_percentile
from wardhouse.operators.temporal import asof_join
from wardhouse.sources.warehouse import Tables

# The central 95 percent of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_95 = 1.96


def _finite_results(tables: Tables) -> DataFrame:
    return tables[t.STG_LAB_RESULTS].filter(is_finite("result_value"))


def patient_health_summary(tables: Tables) -> DataFrame:
    """Summarize each patient's visits and the tests whose latest result is abnormal, for outreach lists."""
    visits = tables[t.STG_APPOINTMENTS].filter(terms.is_completed())
    last_visits = visits.groupBy("patient_id").agg(
        F.max("scheduled_at").alias("last_visit_at")
    )
    abnormal_test_name = F.when(
        F.col("last_abnormal_at") == F.col("last_result_at"), F.col("test_name")
    )
    lab_summary = (
        tables[t.STG_LAB_RESULTS]
        .filter(all_not_null("test_name", "collected_at"))
        .groupBy("patient_id", "test_name")
        .agg(
            F.count("*").alias("results"),
            F.max("collected_at").alias("last_result_at"),
            F.max(F.when(terms.is_abnormal(), F.col("collected_at"))).alias(
                "last_abnormal_at"
            ),
        )
        .groupBy("patient_id")
        .agg(
            F.sum("results").alias("results"),
            F.count("*").alias("tests"),
            F.max("last_result_at").alias("last_result_at"),
            F.array_join(F.array_sort(F.collect_list(abnormal_test_name)), "|").alias(
                "abnormal_tests"
            ),
        )
    )
    return (
        tables[t.DIM_PATIENTS]
        .filter(F.isnotnull("patient_id"))
        .select("patient_id", "age_group", "completed_appointments")
        .join(last_visits, "patient_id", "left")
        .join(lab_summary, "patient_id", "left")
        .fillna({"results": 0, "tests": 0, "abnormal_tests": ""})
    )


def abnormal_lab_follow_up(
    tables: Tables, max_delay: timedelta = timedelta(days=30)
) -> DataFrame:
    """Join each abnormal result to the patient's next completed visit and flag follow-ups within `max_delay`."""
    abnormal_labs = (
        tables[t.STG_LAB_RESULTS]
        .filter(terms.is_abnormal() & F.isnotnull("collected_at"))
        .select("result_id", "patient_id", "test_name", "collected_at", "result_flag")
    )
    visits = (
        tables[t.STG_APPOINTMENTS]
        .filter(terms.is_dated_visit())
        .select("patient_id", "appointment_id", "scheduled_at")
        .withColumnsRenamed(
            {"appointment_id": "next_appointment_id", "scheduled_at": "next_visit_at"}
        )
    )
    visits = dedup_first(visits, ["patient_id", "next_visit_at"])
    joined = asof_join(
        abnormal_labs,
        visits,
        ["patient_id"],
        "collected_at",
        "next_visit_at",
        forward=True,
        strict=True,
        salt=Salt(),
    )
    is_timely = F.coalesce(
        F.col("next_visit_at") - F.col("collected_at") <= F.lit(max_delay), F.lit(False)
    )
    return joined.select(
        *abnormal_labs.columns,
        "next_appointment_id",
        "next_visit_at",
        is_timely.alias("followed_up"),
    )


def latest_lab_before_visit(tables: Tables) -> DataFrame:
    """Join each appointment to the patient's latest specimen as of that time, with the specimen's age in days."""
    specimens = (
        tables[t.STG_LAB_RESULTS]
        .groupBy("patient_id", F.col("collected_at").alias("last_collected_at"))
        .agg(
            F.count("*").alias("results"),
            F.count_if(terms.is_abnormal()).alias("abnormal_results"),
        )
    )
    appointments = tables[t.STG_APPOINTMENTS].select(
        "appointment_id", "patient_id", "scheduled_at"
    )
    joined = asof_join(
        appointments, specimens, ["patient_id"], "scheduled_at", "last_collected_at"
    )
    age_days = days_between("last_collected_at", "scheduled_at")
    return fill_zero(joined, ["results", "abnormal_results"]).withColumn(
        "age_days", age_days
    )


def lab_value_changes(tables: Tables) -> DataFrame:
    """Compare each reading with the previous one per patient, test and unit. Timestamp ties use the highest value."""
    series_keys = ["patient_id", "test_name", "unit"]
    readings = (
        _finite_results(tables)
        .filter(all_not_null("patient_id", "test_name", "collected_at"))
        .groupBy(*series_keys, "collected_at")
        .agg(
            F.max("result_value").alias("result_value"),
            F.max_by("result_flag", "result_value").alias("result_flag"),
        )
    )
    lag_cols = ["collected_at", "result_value", "result_flag"]
    lagged = with_previous(
        readings, by_local_time(series_keys, "collected_at"), lag_cols, "previous"
    )
    previous_value = F.col("previous.result_value")
    return lagged.filter(F.isnotnull("previous")).select(
        *readings.columns,
        previous_value.alias("previous_value"),
        F.col("previous.result_flag").alias("previous_flag"),
        days_between("previous.collected_at", "collected_at").alias("days_between"),
        F.try_divide(
            (F.col("result_value") - previous_value) * 100, previous_value
        ).alias("change_pct"),
    )


def lab_value_percentiles(tables: Tables) -> DataFrame:
    """Compute the exact 2.5th, 50th and 97.5th percentiles of each test's values by gender and age group."""
    patients = tables[t.DIM_PATIENTS].select("patient_id", "gender", "age_group")
    results = lookup(
        _finite_results(tables), patients, ["patient_id"], "inner", salt=Salt()
    )
    group_cols = ["test_name", "unit", "gender", "age_group"]
    probs = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
    percentiles = [
        exact_percentile("result_value", prob).alias(name)
        for name, prob in probs.items()
    ]
    by_group = distribution(results, group_cols, "result_value").groupBy(*group_cols)
    return by_group.agg(F.sum("tied").alias("results"), *percentiles)


def monthly_lab_quantiles(tables: Tables, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each test's values per month, using mergeable sketches."""
    probs = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "result_value", list(probs.values()), round(1 / rank_error)
    )
    by_month = _finite_results(tables).groupBy(
        "test_name", "unit", month_of("collected_at").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("results"),
        *[quantiles[i].alias(name) for i, name in enumerate(probs)],
    )


def lab_empirical_ranges(tables: Tables, z_threshold: float = 3.0) -> DataFrame:
    """Estimate each test's reference range from its observed results after removing outliers."""
    results = _finite_results(tables).filter(F.isnotnull("test_name"))
    margin = F.col("sd") * _Z_SCORE_95
    return trim_outliers(
        results, ["test_name", "unit"], "result_value", z_threshold
    ).select(
        "test_name",
        "unit",
        F.col("total").alias("results"),
        "kept",
        F.col("passes").alias("rounds"),
        F.col("mean").alias("mean_value"),
        F.col("sd").alias("sd_value"),
        (F.col("mean") - margin).alias("usual_low"),
        (F.col("mean") + margin).alias("usual_high"),
    )
