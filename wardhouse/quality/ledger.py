"""Audit ledger of every raw row dropped before silver, stored as ingested along with the removal reason."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.parsing import parse_double
from wardhouse.functions.text import trim_spaces
from wardhouse.models import tables as t
from wardhouse.models.silver import clean_appointments, clean_patients
from wardhouse.operators.dedup import dedup_latest
from wardhouse.operators.frames import union_labelled
from wardhouse.operators.joins import Salt, lookup, flag_unlisted_keys, missing_keys
from wardhouse.session import run_for_each
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Table, Tables, Warehouse


def _removed_versions(
    raw_df: DataFrame,
    key: str,
    clean: Callable[..., DataFrame],
    patients: DataFrame | None = None,
) -> DataFrame:
    """Return raw rows dropped by deduplication and, if `patients` is given, latest versions with no matching patient.

    Most ids have a single valid row. A pass over just the key columns finds the other ids, and only their rows are
    numbered and materialized. The row numbers distinguish exact duplicates without shuffling them to one partition.
    """
    orphan_keys = (
        None
        if patients is None
        else missing_keys(clean(raw_df), patients, "patient_id")
    )

    def flag_known_patient(df: DataFrame, salt: Salt) -> DataFrame:
        return (
            df.withColumn("known", F.lit(True))
            if orphan_keys is None
            else flag_unlisted_keys(df, orphan_keys, "known", salt)
        )

    row_key = F.col(key).alias("row_key")
    by_key = flag_known_patient(
        clean(raw_df).select(row_key, "patient_id"), Salt()
    ).groupBy("row_key")
    is_candidate = (F.count("*") > 1) | ~F.bool_and("known")
    candidate_ids = materialize(
        by_key.agg(is_candidate.alias("suspect")).filter("suspect").select("row_key")
    )
    keyed_df = raw_df.withColumn("row_key", trim_spaces(key))
    candidates_df = lookup(
        keyed_df, candidate_ids, ["row_key"], "left_semi", match_nulls=True, salt=Salt()
    )
    candidates_df = materialize(
        candidates_df.withColumn("row_no", F.monotonically_increasing_id())
    )

    deduped_df = dedup_latest(clean(candidates_df, "row_no"), [key], INGESTED_AT)
    latest_df = flag_known_patient(deduped_df.select("*", row_key), Salt("row_key"))
    latest_df = latest_df.select(
        "row_key", F.struct(INGESTED_AT, "row_no", "known").alias("winner")
    )
    reason = (
        F.when(F.col(INGESTED_AT) < F.col("winner")[INGESTED_AT], "superseded")
        .when(F.col("row_no") != F.col("winner.row_no"), "duplicate")
        .when(~F.col("winner.known"), "orphan")
    )
    joined_df = lookup(
        candidates_df, latest_df, ["row_key"], match_nulls=True, salt=Salt("row_no")
    )
    return joined_df.select(*keyed_df.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def removed_patients(tables: Tables) -> DataFrame:
    """Return raw patient rows that are `superseded` by a later load or a `duplicate` within the latest load."""
    return _removed_versions(tables[t.PATIENTS], "patient_id", clean_patients)


def removed_appointments(tables: Tables) -> DataFrame:
    """Return raw appointment rows that are `superseded`, a `duplicate`, or the latest version but an `orphan`."""
    return _removed_versions(
        tables[t.APPOINTMENTS],
        "appointment_id",
        clean_appointments,
        tables[t.STG_PATIENTS],
    )


def removed_lab_results(tables: Tables) -> DataFrame:
    """Return raw lab results whose value cannot be parsed as a number, with the reason `not_numeric`."""
    invalid_df = tables[t.LAB_RESULTS].filter(parse_double("result_value").isNull())
    return invalid_df.withColumns(
        {"row_key": trim_spaces("result_id"), "reason": F.lit("not_numeric")}
    )


_REMOVED_ROWS_BY_SOURCE = {
    t.PATIENTS: removed_patients,
    t.APPOINTMENTS: removed_appointments,
    t.LAB_RESULTS: removed_lab_results,
}


def ledger_table(source: Table) -> Table:
    """Return the audit table that stores a bronze table's removed rows."""
    return Table("audit", f"removed_{source.name}")


def write_ledger(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the removed rows of all three sources, and return each row's key, ingestion time and removal reason."""
    with warehouse.change() as draft:

        def write_removed_rows(source: Table) -> DataFrame:
            return draft.replace(
                ledger_table(source), _REMOVED_ROWS_BY_SOURCE[source](tables)
            )

        ledgers = run_for_each(
            warehouse.spark, write_removed_rows, _REMOVED_ROWS_BY_SOURCE
        )
    entries = {
        source.name: df.select("row_key", INGESTED_AT, "reason")
        for source, df in ledgers.items()
    }
    return union_labelled("table_name", entries)
