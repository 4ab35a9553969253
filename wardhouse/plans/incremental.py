"""Incrementally update silver and gold from a batch of raw patients and appointments.

Batches may be late, out of order or duplicated. After each one, the tables match a full build of all rows received.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.models import gold, silver, terms
from wardhouse.models import tables as t
from wardhouse.models.catalog import AGE_REFERENCE_YEAR, conform_bronze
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
from wardhouse.plans.monthly import refresh_months
from wardhouse.session import run_concurrently
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Table, Tables

_APPOINTMENT_KEY = ["appointment_id"]
_PATIENT_KEY = ["patient_id"]


def merge_patients(draft: Draft, patients: DataFrame) -> DataFrame:
    """Upsert raw patient rows into silver and return the changes."""
    cleaned = silver.clean_patients(patients)
    return merge.upsert(
        draft,
        t.STG_PATIENTS,
        _PATIENT_KEY,
        cleaned,
        merge.last_loaded_wins(cleaned.columns),
    )


def _held_orphans(draft: Draft, template_df: DataFrame) -> DataFrame:
    """Return pending orphan appointments. A full build does not track them, so after one they are derived from bronze."""
    if (
        t.HELD_APPOINTMENTS not in draft
        and t.APPOINTMENTS in draft
        and t.STG_APPOINTMENTS in draft
    ):
        silver_ids = draft[t.STG_APPOINTMENTS].select(*_APPOINTMENT_KEY)
        cleaned = silver.clean_appointments(
            conform_bronze(draft.spark, draft)[t.APPOINTMENTS]
        )
        orphan_ids = lookup(
            cleaned.select(*_APPOINTMENT_KEY),
            silver_ids,
            _APPOINTMENT_KEY,
            "left_anti",
            match_nulls=True,
        )
        orphan_ids = materialize(orphan_ids.distinct())
        return materialize(
            lookup(cleaned, orphan_ids, _APPOINTMENT_KEY, "left_semi", match_nulls=True)
        )
    return draft.read_or_empty(t.HELD_APPOINTMENTS, template_df)


def _find_unknown_patients(incoming: DataFrame, known_patients: DataFrame) -> DataFrame:
    """Return the batch's unknown patient IDs. Only its IDs are looked up, so a small batch shuffles no other patients."""
    referenced_ids = materialize(incoming.select(*_PATIENT_KEY).distinct())
    return missing_keys(
        referenced_ids,
        drop_orphans(
            known_patients.select(*_PATIENT_KEY), referenced_ids, "patient_id"
        ),
        "patient_id",
    )


def _initial_load_appointments(
    draft: Draft, incoming: DataFrame, unknown_patients: DataFrame
) -> DataFrame:
    """Write the initial (and largest) batch directly to silver, extracting its orphans in a separate pass."""

    def dedup_and_filter(versions: DataFrame, how: str) -> DataFrame:
        latest = dedup_latest(versions, _APPOINTMENT_KEY, INGESTED_AT)
        salt = Salt("appointment_id", versions)
        return lookup(
            latest, unknown_patients, _PATIENT_KEY, how, match_nulls=True, salt=salt
        )

    def write_orphans() -> None:
        ids = incoming.select(*_APPOINTMENT_KEY, *_PATIENT_KEY)
        candidate_ids = lookup(
            ids,
            unknown_patients,
            _PATIENT_KEY,
            "left_semi",
            match_nulls=True,
            salt=Salt(),
        )
        candidate_ids = materialize(candidate_ids.select(*_APPOINTMENT_KEY).distinct())
        versions = lookup(
            incoming, candidate_ids, _APPOINTMENT_KEY, "left_semi", match_nulls=True
        )
        draft.replace(
            t.HELD_APPOINTMENTS, dedup_and_filter(materialize(versions), "left_semi")
        )

    def write_silver() -> DataFrame:
        return merge.initial_load(
            draft,
            t.STG_APPOINTMENTS,
            _APPOINTMENT_KEY,
            dedup_and_filter(incoming, "left_anti"),
        )

    return run_concurrently(draft.spark, write_silver, write_orphans)[0]


def merge_appointments(
    draft: Draft, appointments: DataFrame, known_patients: DataFrame
) -> DataFrame:
    """Merge raw appointment rows into silver and return the changes.

    An appointment with an unknown patient is held as an orphan and retried with every later batch. An appointment
    updated to reference an unknown patient is deleted from silver and held in the same way.
    """
    cleaned = silver.clean_appointments(appointments)
    incoming = union_all([cleaned, _held_orphans(draft, cleaned)])
    if t.STG_APPOINTMENTS not in draft:
        return _initial_load_appointments(
            draft, incoming, _find_unknown_patients(incoming, known_patients)
        )
    merge_rule = merge.last_loaded_wins(cleaned.columns)
    resolved, unknown_patients = run_concurrently(
        draft.spark,
        lambda: merge.resolve(
            draft, t.STG_APPOINTMENTS, incoming, _APPOINTMENT_KEY, merge_rule
        ),
        lambda: _find_unknown_patients(incoming, known_patients),
    )
    salt = Salt("appointment_id", keys_like=incoming)
    flagged = flag_unlisted_keys(
        resolved.select("*", "after.patient_id"), unknown_patients, "known", salt
    ).drop("patient_id")
    # An unchanged row is already in silver, so its patient is known.
    flagged = materialize(
        flagged.withColumn("known", F.col("known") | ~merge.is_change())
    )

    orphans = flagged.filter(~F.col("known")).select("after.*")
    changes = merge.filter_changes(flagged, F.col("known")).select(
        *_APPOINTMENT_KEY, "before", "after"
    )
    run_concurrently(
        draft.spark,
        lambda: draft.replace(t.HELD_APPOINTMENTS, orphans),
        lambda: merge.apply_changes(
            draft, t.STG_APPOINTMENTS, _APPOINTMENT_KEY, changes
        ),
    )
    return changes


def summarize_appointment_merge(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return one row with insert, update and delete counts, plus the resulting row count, orphan count and revenue."""
    parts = {
        "changes": changes.select(merge.change_kind()),
        "total_rows": tables[t.STG_APPOINTMENTS].select("status", "price_usd"),
        "held_orphans": tables[t.HELD_APPOINTMENTS].select(),
    }
    return union_labelled("part", parts).agg(
        *[
            F.count_if(F.col("change_kind") == kind).alias(kind)
            for kind in ("inserted", "updated", "deleted")
        ],
        *[
            F.count_if(F.col("part") == part).alias(part)
            for part in ("total_rows", "held_orphans")
        ],
        terms.revenue().alias("revenue_usd"),
    )


def refresh_patients(
    draft: Draft, silver_changes: Iterable[DataFrame], as_of: date | None
) -> DataFrame:
    """Recompute the gold rows of patients whose details or appointments changed, and return the changes.

    Without `as_of`, ages use the stored reference year. A different year changes every age and forces a full refresh.
    """
    stored_year = draft.marks.get(AGE_REFERENCE_YEAR)
    as_of = as_of or date(stored_year or date.today().year, 1, 1)
    patients = draft[t.STG_PATIENTS]
    appointments = draft[t.STG_APPOINTMENTS]
    if t.DIM_PATIENTS in draft and stored_year == as_of.year:
        old_and_new_ids = F.explode(
            F.array("before.patient_id", "after.patient_id")
        ).alias("patient_id")
        affected_ids = materialize(
            union_all(
                changes.select(old_and_new_ids) for changes in silver_changes
            ).distinct()
        )
        patients = lookup(
            patients, affected_ids, _PATIENT_KEY, "left_semi", match_nulls=True
        )
        appointments = lookup(
            appointments,
            affected_ids,
            _PATIENT_KEY,
            "left_semi",
            salt=Salt("appointment_id"),
        )
    draft.marks[AGE_REFERENCE_YEAR] = as_of.year
    recomputed = gold.dim_patients(patients, appointments, as_of)
    if t.DIM_PATIENTS not in draft:
        return merge.initial_load(draft, t.DIM_PATIENTS, _PATIENT_KEY, recomputed)
    return merge.upsert(
        draft,
        t.DIM_PATIENTS,
        _PATIENT_KEY,
        recomputed,
        merge.incoming_wins(recomputed.columns),
    )


def refresh_gold(
    draft: Draft,
    silver_changes: Tables,
    as_of: date | None = None,
    create: Collection[Table] = (),
) -> dict[Table, DataFrame]:
    """Propagate silver changes to the gold patient and monthly tables. Return the changes to the patient table.

    Existing gold tables are always refreshed. Missing ones are built only if listed in `create`.
    """
    target_tables = {*draft, *create}
    if t.MONTHLY_APPOINTMENTS in target_tables:
        refresh_months(draft, silver_changes[t.STG_APPOINTMENTS])
    if t.DIM_PATIENTS in target_tables:
        return {t.DIM_PATIENTS: refresh_patients(draft, silver_changes.values(), as_of)}
    return {}


def merge_batch(
    draft: Draft,
    patients: DataFrame,
    appointments: DataFrame,
    as_of: date,
    create: Collection[Table] = (t.DIM_PATIENTS, t.MONTHLY_APPOINTMENTS),
) -> dict[Table, DataFrame]:
    """Merge raw patients and appointments into silver, run `refresh_gold`, and return the changes by table."""
    incoming_patient_ids = (
        silver.clean_patients(patients).select(*_PATIENT_KEY).distinct()
    )
    known_patients = union_all(
        [
            incoming_patient_ids,
            draft.read_or_empty(t.STG_PATIENTS, incoming_patient_ids),
        ]
    )
    patient_changes, appointment_changes = run_concurrently(
        draft.spark,
        lambda: merge_patients(draft, patients),
        lambda: merge_appointments(draft, appointments, known_patients),
    )
    changes = {t.STG_PATIENTS: patient_changes, t.STG_APPOINTMENTS: appointment_changes}
    return changes | refresh_gold(draft, changes, as_of, create)


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the refreshed monthly table `after` with a `change_kind` per month: `new`, `changed` or `unchanged`."""
    previous = before.select("month", F.struct(*after.columns).alias("earlier"))
    is_unchanged = F.col("earlier") == F.struct(*after.columns)
    change_kind = (
        F.when(F.isnull("earlier"), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    return lookup(after, previous, ["month"], match_nulls=True).select(
        *after.columns, change_kind.alias("change_kind")
    )
