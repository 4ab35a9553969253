"""Entry points that run each report on a folder of bronze tables.

Silver and gold are derived within the query, so Spark cleans only the tables and columns that the report needs.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models import tables as t
from wardhouse.models.catalog import open_bronze, materialize_models
from wardhouse.reports import engagement, labs, revenue, scheduling, standing
from wardhouse.sources.warehouse import Warehouse


def provider_no_show_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compare providers by no-show rate."""
    return standing.provider_no_show_rate(open_bronze(spark, bronze_dir))


def revenue_growth(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth."""
    return standing.revenue_growth(open_bronze(spark, bronze_dir))


def top_patients_by_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the top three patients by revenue in each state."""
    return standing.top_patients_by_state(open_bronze(spark, bronze_dir))


def abnormal_by_test_and_age(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute the abnormal result rate by test and age group."""
    return standing.abnormal_by_test_and_age(open_bronze(spark, bronze_dir))


def abnormal_by_test(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compare tests by abnormal result rate."""
    return standing.abnormal_by_test(open_bronze(spark, bronze_dir))


def age_group_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize appointments and revenue per patient by age group."""
    return standing.age_group_summary(open_bronze(spark, bronze_dir))


def monthly_trend(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return monthly appointments and revenue from the materialized gold table, and print a preview to stderr."""
    gold = materialize_models(
        spark, open_bronze(spark, bronze_dir), [t.MONTHLY_APPOINTMENTS]
    ).snapshot()
    print(
        "The first months:",
        *standing.monthly_preview(gold).collect(),
        sep="\n",
        file=sys.stderr
    )
    return standing.monthly_trend(gold)


def monthly_preview(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return a preview of the first five months."""
    return standing.monthly_preview(open_bronze(spark, bronze_dir))


def no_show_by_type_and_time(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Break down no-shows by appointment type, weekday and hour."""
    return scheduling.no_show_by_type_and_time(open_bronze(spark, bronze_dir))


def kpi_cube(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build a cube of appointment KPIs over month, state and type."""
    return scheduling.kpi_cube(open_bronze(spark, bronze_dir))


def provider_monthly_scorecard(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute monthly performance metrics for each provider."""
    return scheduling.provider_monthly_scorecard(open_bronze(spark, bronze_dir))


def no_show_recovery(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the no-shows followed by a make-up visit within 30 days."""
    return scheduling.no_show_recovery(open_bronze(spark, bronze_dir))


def provider_double_bookings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find overlapping bookings for the same provider."""
    return scheduling.provider_double_bookings(open_bronze(spark, bronze_dir))


def chart_review_sample(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sample 20 visits per provider for manual chart review."""
    return scheduling.chart_review_sample(open_bronze(spark, bronze_dir))


def signup_cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute patient retention for each monthly signup cohort."""
    return engagement.signup_cohort_retention(open_bronze(spark, bronze_dir))


def signup_funnel(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute the conversion funnel from signup to second visit."""
    return engagement.signup_funnel(open_bronze(spark, bronze_dir))


def rolling_active_patients(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count active patients over trailing 1-, 7- and 30-day windows for each date."""
    return engagement.rolling_active_patients(open_bronze(spark, bronze_dir))


def care_episodes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sessionize visits into episodes of care."""
    return engagement.care_episodes(open_bronze(spark, bronze_dir))


def approx_active_patients(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimate active patients per state and period by storing monthly sketches and merging them."""
    sketches = engagement.activity_sketches(open_bronze(spark, bronze_dir))
    stored_sketches = Warehouse.temporary(spark).replace(
        engagement.ACTIVITY_SKETCHES, sketches
    )
    return engagement.estimate_active_patients(stored_sketches)


def revenue_deciles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Measure revenue concentration by patient decile."""
    return revenue.revenue_deciles(open_bronze(spark, bronze_dir))


def revenue_by_state_at_visit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Attribute revenue to the patient's state at the time of each visit."""
    return revenue.revenue_by_state_at_visit(open_bronze(spark, bronze_dir))


def monthly_restatement(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Report how each month's totals changed after month-end close."""
    return revenue.monthly_restatement(open_bronze(spark, bronze_dir))


def patient_health_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize each patient's unresolved abnormal results and last visit."""
    return labs.patient_health_summary(open_bronze(spark, bronze_dir))


def abnormal_lab_follow_up(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Flag whether each abnormal result was followed by a visit within 30 days."""
    return labs.abnormal_lab_follow_up(open_bronze(spark, bronze_dir))


def latest_lab_before_visit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Report the age of the patient's latest lab results as of each appointment."""
    return labs.latest_lab_before_visit(open_bronze(spark, bronze_dir))


def lab_value_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute the change between consecutive lab values per patient, test and unit."""
    return labs.lab_value_changes(open_bronze(spark, bronze_dir))


def lab_value_percentiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute lab value percentiles by gender and age group."""
    return labs.lab_value_percentiles(open_bronze(spark, bronze_dir))


def approx_lab_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimate monthly quantiles for each test to track distribution drift."""
    return labs.monthly_lab_quantiles(open_bronze(spark, bronze_dir))


def lab_empirical_ranges(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimate each test's reference range from its observed results."""
    return labs.lab_empirical_ranges(open_bronze(spark, bronze_dir))
