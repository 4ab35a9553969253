"""Standard management reports produced after every build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import money_sum
from wardhouse.functions.numbers import growth_pct, percent, ratio
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.operators.frames import preview, sort_report
from wardhouse.operators.joins import lookup
from wardhouse.operators.ranking import top_n_per_group
from wardhouse.operators.sequences import previous_period
from wardhouse.sources.warehouse import Tables


def provider_no_show_rate(tables: Tables) -> DataFrame:
    """Return each provider's appointment count and no-show rate, highest rate first."""
    by_provider = tables[t.STG_APPOINTMENTS].groupBy("provider_name")
    rates = by_provider.agg(F.count("*").alias("appointments"), terms.no_show_rate())
    return sort_report(
        rates, "no_show_rate_pct", "provider_name", descending=["no_show_rate_pct"]
    )


def revenue_growth(tables: Tables) -> DataFrame:
    """Compute each month's revenue growth relative to the previous month with appointments."""
    monthly = tables[t.MONTHLY_APPOINTMENTS].select(
        "month",
        "revenue_usd",
        previous_period("revenue_usd", "month").alias("prev_month_revenue"),
    )
    return sort_report(
        monthly.withColumn(
            "growth_pct", growth_pct("revenue_usd", "prev_month_revenue")
        ),
        "month",
    )


def top_patients_by_state(tables: Tables, n: int = 3) -> DataFrame:
    """Return the patients ranked `n` or better by lifetime revenue per state. Ties share a rank and are all included."""
    patients = tables[t.DIM_PATIENTS].select(
        "state", "patient_id", "lifetime_revenue_usd"
    )
    top_patients = top_n_per_group(
        patients, ["state"], "lifetime_revenue_usd", n, "rank_in_state"
    )
    return sort_report(top_patients, "state", "rank_in_state", "patient_id")


def abnormal_by_test_and_age(tables: Tables) -> DataFrame:
    """Compute the abnormal rate per test and age group. Results for unknown patients have no age and are excluded."""
    age_groups = tables[t.DIM_PATIENTS].select("patient_id", "age_group")
    by_patient = (
        tables[t.STG_LAB_RESULTS]
        .groupBy("patient_id", "test_name")
        .agg(
            F.count("*").alias("results"),
            F.count_if(terms.is_abnormal()).alias("abnormal"),
        )
    )
    rates = (
        lookup(by_patient, age_groups, ["patient_id"], "inner")
        .groupBy("test_name", "age_group")
        .agg(
            F.sum("results").alias("results"),
            percent(F.sum("abnormal"), F.sum("results")).alias("abnormal_rate_pct"),
        )
    )
    return sort_report(rates, "test_name", "age_group")


def abnormal_by_test(tables: Tables) -> DataFrame:
    """Return each test's result count and abnormal rate, highest rate first."""
    rates = (
        tables[t.STG_LAB_RESULTS]
        .groupBy("test_name")
        .agg(F.count("*").alias("results"), terms.abnormal_rate())
    )
    return sort_report(
        rates, "abnormal_rate_pct", "test_name", descending=["abnormal_rate_pct"]
    )


def monthly_trend(tables: Tables) -> DataFrame:
    """Return appointment counts and revenue by month, with revenue cast to double for charting."""
    monthly = tables[t.MONTHLY_APPOINTMENTS]
    return sort_report(
        monthly.select(
            "month", "total_appointments", F.col("revenue_usd").cast("double")
        ),
        "month",
    )


def monthly_preview(tables: Tables) -> DataFrame:
    """Return all metrics for the first five months."""
    return preview(tables[t.MONTHLY_APPOINTMENTS], "month")


def age_group_summary(tables: Tables) -> DataFrame:
    """Return patient count, mean appointments and mean lifetime revenue per age group. Inactive patients count as zero."""

    def mean(column: str) -> Column:
        return ratio(F.sum(column), F.count("*"), half_even=True)

    by_age = tables[t.DIM_PATIENTS].groupBy("age_group")
    summary = by_age.agg(
        F.count("patient_id").alias("patients"),
        mean("total_appointments").alias("avg_appointments"),
        mean("lifetime_revenue_usd").alias("avg_revenue"),
    )
    return sort_report(summary, "age_group")


def total_revenue() -> Column:
    """Aggregate over the monthly table: total revenue, rounded to whole dollars."""
    return F.bround(money_sum("revenue_usd")).cast("long").alias("total_revenue_usd")


def best_month() -> Column:
    """Aggregate over the monthly table: the earliest month with the highest revenue, formatted like `March 2025`."""
    top_month = F.min_by(
        "month", F.struct(-F.col("revenue_usd"), F.isnull("month"), "month")
    )
    return F.date_format(top_month, "MMMM yyyy").alias("best_month")


def overall_no_show_rate() -> Column:
    """Aggregate over the monthly table: the no-show rate across all appointments, not the mean of monthly rates."""
    return percent(
        F.sum("no_shows"), F.sum("total_appointments"), half_even=True
    ).alias("overall_no_show_rate_pct")


def headlines(tables: Tables) -> DataFrame:
    """Return a single row with the total revenue, the best month and the overall no-show rate."""
    return tables[t.MONTHLY_APPOINTMENTS].agg(
        total_revenue(), best_month(), overall_no_show_rate()
    )
