"""Entry points for detecting duplicate patients directly from a folder of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.identity import linkage, matching
from wardhouse.models.catalog import open_bronze


def duplicate_patient_candidates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find likely duplicate patient pairs, allowing for typos in the name."""
    return matching.duplicate_patient_candidates(open_bronze(spark, bronze_dir))


def patient_identity_clusters(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Cluster patient IDs that are transitively linked by shared identifying attributes."""
    return matching.patient_identity_clusters(open_bronze(spark, bronze_dir))


def patient_record_linkage(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Link patient IDs that likely belong to the same person, and build each person's golden record."""
    return linkage.patient_record_linkage(open_bronze(spark, bronze_dir))
