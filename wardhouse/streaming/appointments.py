"""Streaming jobs for raw appointments: monthly KPIs, orphan tracking and per-file data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.functions.columns import all_not_null
from wardhouse.models import tables as t
from wardhouse.models.silver import clean_appointments, clean_patients
from wardhouse.operators.dedup import dedup_latest
from wardhouse.operators.frames import union_all, union_labelled
from wardhouse.operators.joins import (
    Salt,
    drop_orphans,
    lookup,
    flag_unlisted_keys,
    missing_keys,
)
from wardhouse.plans import merge
from wardhouse.plans.incremental import merge_appointments, refresh_gold
from wardhouse.sources.csv_files import INGESTED_AT, SOURCE_FILE
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Table, Warehouse
from wardhouse.streaming.sink import publish_batches

PATIENT_SIGHTINGS = Table("audit", "patient_sightings")
APPOINTMENT_SIGHTINGS = Table("audit", "appointment_sightings")
APPOINTMENT_WAITS = Table("audit", "appointment_waits")
FILE_DEFECTS = Table("audit", "appointment_file_defects")

_PATIENT_LOADED_AT = "patient_loaded_at"
_BULK_BATCH_RATIO = 0.25

# Maps each defect to the cleaned column that is null when the defect is present.
_DEFECTS = {
    "missing_id": "appointment_id",
    "bad_status": "status",
    "bad_time": "scheduled_at",
    "bad_duration": "duration_minutes",
    "bad_price": "price_usd",
}


def maintain_monthly_kpis(
    appointments: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update silver appointments and the monthly gold table for patients in the warehouse.

    A correction must retract its previous version from an exact distinct count, which a streaming aggregate cannot
    do. Instead, each batch is merged into silver and the resulting changes are applied to the monthly aggregates.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes = merge_appointments(draft, batch_df, draft[t.STG_PATIENTS])
        refresh_gold(
            draft, {t.STG_APPOINTMENTS: changes}, create=[t.MONTHLY_APPOINTMENTS]
        )

    return publish_batches(appointments, warehouse, "monthly_kpis", process_batch)


def _with_outcome(bookings: DataFrame, patients: DataFrame, salt: Salt) -> DataFrame:
    """Add the patient's first load time and an `outcome` to each booking (null unless the patient is late or missing)."""
    first_load_times = patients.groupBy("patient_id").agg(
        F.min(INGESTED_AT).alias(_PATIENT_LOADED_AT)
    )
    is_patient_late = F.col(_PATIENT_LOADED_AT) > F.col(INGESTED_AT)
    outcome = F.when(F.isnull(_PATIENT_LOADED_AT), "orphan").when(
        is_patient_late, "resolved_late"
    )
    classified = lookup(
        bookings, first_load_times, ["patient_id"], salt=salt
    ).withColumn("outcome", outcome)
    return classified.withColumnRenamed(INGESTED_AT, "appointment_loaded_at")


def _update_waits(draft: Draft, batch_df: DataFrame) -> None:
    """Append a batch's load events, reclassify the affected appointments and merge the changes into the waits table.

    If the batch holds more than 25% of all load events, a full recompute is cheaper than an incremental merge.
    """
    is_patient = F.col("entity") == t.PATIENTS.name
    key = ["appointment_id"]
    new_patients = draft.append(
        PATIENT_SIGHTINGS, batch_df.filter(is_patient).select("patient_id", INGESTED_AT)
    )
    new_bookings = draft.append(
        APPOINTMENT_SIGHTINGS,
        batch_df.filter(~is_patient).select(*key, "patient_id", INGESTED_AT),
    )
    patients = draft[PATIENT_SIGHTINGS]
    bookings = draft[APPOINTMENT_SIGHTINGS]
    if (
        union_all([new_patients, new_bookings]).count()
        > union_all([patients, bookings]).count() * _BULK_BATCH_RATIO
    ):
        classified = _with_outcome(
            dedup_latest(bookings, key, INGESTED_AT),
            patients,
            Salt(*key, keys_like=bookings),
        )
        draft.replace(APPOINTMENT_WAITS, classified.filter(F.isnotnull("outcome")))
        return

    def classify(df: DataFrame) -> DataFrame:
        return _with_outcome(
            df,
            drop_orphans(patients, df.select("patient_id").distinct(), "patient_id"),
            Salt(),
        )

    # A patient's first load time can only decrease, so a new wait can only come from a new appointment row whose
    # patient is late or missing.
    existing_waits = draft.read_or_empty(APPOINTMENT_WAITS, new_bookings)
    candidates = [
        classify(new_bookings).filter(F.isnotnull("outcome")),
        lookup(
            existing_waits,
            new_bookings.select(key).distinct(),
            key,
            "left_semi",
            match_nulls=True,
        ),
        drop_orphans(
            existing_waits,
            new_patients.select("patient_id").distinct(),
            "patient_id",
            Salt(*key),
        ),
    ]
    affected_keys = materialize(
        union_all(df.select(key) for df in candidates).distinct()
    )
    versions = lookup(bookings, affected_keys, key, "left_semi", match_nulls=True)
    classified = materialize(
        classify(materialize(dedup_latest(versions, key, INGESTED_AT)))
    )
    resolved = merge.resolve(
        draft,
        APPOINTMENT_WAITS,
        classified,
        key,
        merge.incoming_wins(classified.columns),
    )
    merge.apply_changes(
        draft,
        APPOINTMENT_WAITS,
        key,
        merge.filter_changes(resolved, F.isnotnull("after.outcome")),
    )


def track_orphans(
    patients: DataFrame, appointments: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Match the two streams and maintain a table of appointments that were loaded before their patient.

    An appointment is an `orphan` until its patient arrives, and `resolved_late` from that batch onwards.
    Each row's IDs and load time are stored in the warehouse rather than in streaming state: patients can arrive
    arbitrarily late, so the state would be unbounded and exceed executor memory.
    """
    load_events = {
        t.PATIENTS.name: clean_patients(patients).select("patient_id", INGESTED_AT),
        t.APPOINTMENTS.name: clean_appointments(appointments).select(
            "appointment_id", "patient_id", INGESTED_AT
        ),
    }
    return publish_batches(
        union_labelled("entity", load_events), warehouse, "sightings", _update_waits
    )


def count_defects(appointments: DataFrame, known_patients: DataFrame) -> DataFrame:
    """Count total rows, rows with each defect type and clean rows per source file."""
    cleaned = clean_appointments(appointments, SOURCE_FILE)
    is_known = F.col("known")
    flags = [F.isnull(column).alias(defect) for defect, column in _DEFECTS.items()]
    flagged = cleaned.select(
        SOURCE_FILE,
        "patient_id",
        *flags,
        all_not_null(*_DEFECTS.values()).alias("complete"),
    )
    checked = flag_unlisted_keys(
        flagged, missing_keys(cleaned, known_patients, "patient_id"), "known", Salt()
    )
    return checked.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(defect).alias(defect) for defect in _DEFECTS],
        F.count_if(~is_known).alias("orphans"),
        F.count_if(is_known & F.col("complete")).alias("clean_rows"),
    )


def monitor_quality(appointments: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain running `count_defects` totals per source file, checking each batch against the current patients.

    Counts are computed per batch and added to the stored totals. A stateful query could not compute a batch's unknown
    patients before the join, and a shared account would cause skew by sending all of its rows to one task.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts = count_defects(batch_df, draft[t.STG_PATIENTS])
        totals = F.struct(
            *[F.sum(name).alias(name) for name in counts.drop(SOURCE_FILE).columns]
        )
        merge.upsert(draft, FILE_DEFECTS, [SOURCE_FILE], counts, totals)

    return publish_batches(appointments, warehouse, FILE_DEFECTS.name, process_batch)
