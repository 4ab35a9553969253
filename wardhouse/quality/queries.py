"""Entry points that run each data quality check and audit on a folder of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models.catalog import open_bronze, materialize_models
from wardhouse.quality import audits, ledger, monitoring, violations
from wardhouse.quality.rules import evaluate_rules
from wardhouse.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the failure count of every rule on all six models and log the overall result."""
    report = evaluate_rules(
        materialize_models(spark, open_bronze(spark, bronze_dir)).snapshot()
    )
    report.log_verdict()
    return report.to_frame(spark)


def check_unique(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find duplicate keys."""
    return violations.repeated_keys(open_bronze(spark, bronze_dir))


def check_not_null(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find rows with a null in a required column."""
    return violations.missing_values(open_bronze(spark, bronze_dir))


def check_accepted_values(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find values that are not in their column's accepted list."""
    return violations.unaccepted_values(open_bronze(spark, bronze_dir))


def check_relationship(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find orphan rows that reference a nonexistent patient."""
    return violations.unknown_patients(open_bronze(spark, bronze_dir))


def check_non_negative(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find negative monetary amounts."""
    return violations.negative_amounts(open_bronze(spark, bronze_dir))


def check_between(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find percentages outside the range 0 to 100."""
    return violations.impossible_percentages(open_bronze(spark, bronze_dir))


def cleaning_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning."""
    return audits.cleaning_audit(open_bronze(spark, bronze_dir))


def time_parse_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the dates and timestamps that parse successfully."""
    return audits.time_parse_audit(open_bronze(spark, bronze_dir))


def number_parse_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the values that parse as valid numbers."""
    return audits.number_parse_audit(open_bronze(spark, bronze_dir))


def category_mapping_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Report how each raw category value is normalized."""
    return audits.category_mapping_audit(open_bronze(spark, bronze_dir))


def lab_range_coverage(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Report which lab flags are based on a missing or mismatched reference range."""
    return audits.lab_range_coverage(open_bronze(spark, bronze_dir))


def layer_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Reconcile totals between the materialized gold and silver tables."""
    return audits.layer_reconciliation(
        materialize_models(spark, open_bronze(spark, bronze_dir)).snapshot()
    )


def removed_rows_ledger(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List the raw rows dropped before silver, with the reason for each."""
    return ledger.write_ledger(
        open_bronze(spark, bronze_dir), Warehouse.temporary(spark)
    )


def column_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Profile the raw columns."""
    return monitoring.column_profile(open_bronze(spark, bronze_dir))


def load_lateness(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize the delay between event time and ingestion."""
    return monitoring.load_lateness(open_bronze(spark, bronze_dir))


def load_volume_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Flag missing nightly loads and volume drops or spikes for each source."""
    return monitoring.load_volume_anomalies(open_bronze(spark, bronze_dir))


def approx_heavy_keys(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find hot keys that make up a large share of the rows."""
    return monitoring.heavy_keys(open_bronze(spark, bronze_dir))
