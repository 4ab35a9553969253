"""Purge patients whose data retention period has expired."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import trim_spaces
from wardhouse.models import tables as t
from wardhouse.models.catalog import ClinicTables
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import Salt, lookup
from wardhouse.plans.build import MODELS_BEHIND_BRONZE
from wardhouse.plans.differences import compare_tables
from wardhouse.plans.maintenance import find_unreferenced_folders
from wardhouse.plans.nightly import UnfinishedBuild
from wardhouse.session import run_for_each
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Table, Tables, Warehouse

log = logging.getLogger(__name__)

_AGGREGATE_TABLES = (t.MONTHLY_APPOINTMENTS, t.MONTHLY_LAB_RESULTS)


@dataclass(frozen=True)
class PurgeResult:
    """A per-table `summary`, and `leftovers`: folders from earlier runs that must be deleted to complete the purge."""

    summary: DataFrame
    leftovers: list[str]


def find_expired_patients(tables: Tables, cutoff: date) -> DataFrame:
    """Return the ids of patients whose latest signup, appointment or specimen collection precedes the cutoff.

    Patients with no dated activity are retained.
    """
    time_cols = {
        t.STG_PATIENTS: "signup_at",
        t.STG_APPOINTMENTS: "scheduled_at",
        t.STG_LAB_RESULTS: "collected_at",
    }
    events = union_all(
        tables[table].select(
            "patient_id",
            F.col(time_col).alias("time"),
            F.lit(table == t.STG_PATIENTS).alias("known"),
        )
        for table, time_col in time_cols.items()
    )
    is_expired = (F.bool_or("known") & (F.max("time").cast("date") < cutoff)).alias(
        "expired"
    )
    return (
        events.groupBy("patient_id")
        .agg(is_expired)
        .filter("expired AND patient_id IS NOT NULL")
        .select("patient_id")
    )


def _exclude_ids(df: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose trimmed id is in the single-column `excluded_ids`. No-op if `df` lacks that column."""
    (column,) = excluded_ids.columns
    if column not in df.columns:
        return df
    keyed_df = df.withColumn("_erased", trim_spaces(column))
    excluded_ids = excluded_ids.toDF("_erased")
    return lookup(
        keyed_df, excluded_ids, ["_erased"], "left_anti", match_nulls=True, salt=Salt()
    ).drop("_erased")


def _purge_rows(
    df: DataFrame, patient_ids: DataFrame, appointment_ids: DataFrame
) -> DataFrame:
    """Drop rows that reference any of the given patients or appointments.

    Filtering by patient removes nearly all appointment versions. The rest are found by joining on ids alone, which
    avoids shuffling full rows against the large set of appointment ids.
    """
    df = _exclude_ids(df, patient_ids)
    if "appointment_id" not in df.columns:
        return df
    remaining_ids = df.select(trim_spaces("appointment_id").alias("appointment_id"))
    ids_to_purge = lookup(
        remaining_ids,
        appointment_ids,
        ["appointment_id"],
        "left_semi",
        match_nulls=True,
    )
    return _exclude_ids(df, materialize(ids_to_purge.distinct()))


def purge_expired(warehouse: Warehouse, cutoff: date) -> PurgeResult:
    """Atomically delete expired patients and all versions of their appointments from every table referencing either.

    The monthly tables are recomputed, and earlier warehouse versions can no longer be read. The library deletes only
    files written by this run, so the remaining folders are returned for the operator to delete.
    The purge is idempotent, even after an interruption. No other job may write concurrently.
    """
    before = warehouse.snapshot()
    if MODELS_BEHIND_BRONZE in before.marks:
        raise UnfinishedBuild(
            "the last build did not write every model; build again before purging"
        )
    patient_ids = materialize(find_expired_patients(before, cutoff))
    to_purge = lookup(
        before[t.STG_APPOINTMENTS],
        patient_ids,
        ["patient_id"],
        "left_semi",
        salt=Salt("appointment_id"),
    )
    appointment_ids = materialize(to_purge.select("appointment_id"))
    pii_tables = [
        table
        for table, df in before.items()
        if {"patient_id", "appointment_id"} & set(df.columns)
    ]

    with warehouse.change() as draft:

        def purge_table(table: Table) -> DataFrame:
            return draft.replace(
                table, _purge_rows(draft[table], patient_ids, appointment_ids)
            )

        clinic = ClinicTables(draft.__getitem__, cutoff)
        clinic.update(run_for_each(warehouse.spark, purge_table, pii_tables))
        clinic.write_all(draft, _AGGREGATE_TABLES)

    # A purge adds no keys, so any row reported as added is an existing row whose values changed.
    metrics = [
        "rows_before",
        "rows_after",
        F.col("rows_added").alias("rows_changed"),
        "revenue_usd",
    ]
    diff_df = compare_tables(
        before,
        warehouse.snapshot(),
        [table for table in pii_tables if table.layer != "gold"],
    )
    summary = materialize(diff_df.select("layer", "table_name", *metrics))
    warehouse.forget_history()
    if unreferenced := find_unreferenced_folders(warehouse, keep_versions=1):
        log.error(
            "Erased rows remain in %d folders of earlier runs until those are deleted",
            len(unreferenced),
        )
    return PurgeResult(summary, unreferenced)
