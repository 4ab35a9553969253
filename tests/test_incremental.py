"""Check that incremental jobs produce the same results as a full build, regardless of batch order."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import example
from tests.builders import make_bronze_df
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.models import tables as t
from wardhouse.models.catalog import MODELS, ClinicTables, open_bronze
from wardhouse.plans.incremental import merge_batch, summarize_appointment_merge
from wardhouse.plans.lab_files import append_lab_files
from wardhouse.plans.merge import change_kind
from wardhouse.plans.nightly import load_delivery


@pytest.fixture
def merge(spark, warehouse):
    """Return a function that merges one batch of rows, in `make_bronze_df` format, and returns the changes."""

    def run_merge(patients=(), appointments=(), gold=(), as_of=example.AS_OF):
        with warehouse.change() as draft:
            batch = make_bronze_df(spark, t.PATIENTS, *patients), make_bronze_df(
                spark, t.APPOINTMENTS, *appointments
            )
            return merge_batch(draft, *batch, as_of, gold)

    return run_merge


def test_out_of_order_and_replayed_batches_match_full_build(
    spark, warehouse, awkward_folder
):
    full_build = open_bronze(spark, awkward_folder)
    for bucket in (1, 0, 1):
        batch = [
            full_build[table].filter(F.pmod(F.xxhash64("*"), 2) == bucket)
            for table in (t.PATIENTS, t.APPOINTMENTS)
        ]
        before = warehouse.snapshot()
        with warehouse.change() as draft:
            changes = merge_batch(draft, *batch, full_build.as_of)

    assert all(df.isEmpty() for df in changes.values())
    for model in (
        t.STG_PATIENTS,
        t.STG_APPOINTMENTS,
        t.DIM_PATIENTS,
        t.MONTHLY_APPOINTMENTS,
    ):
        assert_rows_equal(warehouse[model], full_build[model])
    assert warehouse.snapshot().used_folders() - before.used_folders() == set(
        draft.folders(t.HELD_APPOINTMENTS)
    )


def test_orphan_is_held_until_patient_arrives_and_held_again_after_correction(
    warehouse, merge
):
    def merge_stats(**batch):
        changes_df = merge(**batch)[t.STG_APPOINTMENTS]
        return (
            summarize_appointment_merge(warehouse.snapshot(), changes_df)
            .first()
            .asDict()
        )

    zeros = dict.fromkeys(
        ["inserted", "updated", "deleted", "total_rows", "held_orphans", "revenue_usd"],
        0,
    )
    assert merge_stats(appointments=[{}]) == zeros | {"held_orphans": 1}
    assert merge_stats(patients=[{}]) == zeros | {
        "inserted": 1,
        "total_rows": 1,
        "revenue_usd": 100,
    }
    assert merge_stats(appointments=[{"patient_id": "P9", "load": 3}]) == zeros | {
        "deleted": 1,
        "held_orphans": 1,
    }
    assert merge_stats(appointments=[{"load": 2}]) == zeros | {"held_orphans": 1}


def test_rescheduled_appointment_rewrites_only_affected_month_partitions(
    warehouse, merge
):
    def list_june_files():
        return (
            warehouse.snapshot()
            .read_months(t.MONTHLY_APPOINTMENTS, [date(2024, 6, 1)])
            .inputFiles()
        )

    merge(
        [{}],
        [{}, {"appointment_id": "A2", "scheduled_at": "2024-06-05"}],
        gold=[t.MONTHLY_APPOINTMENTS],
    )
    files_before = list_june_files()
    merge(appointments=[{"scheduled_at": "2024-03-05", "load": 2}])
    assert_rows_equal(
        warehouse[t.MONTHLY_APPOINTMENTS].select("month"),
        [(date(2024, 3, 1),), (date(2024, 6, 1),)],
    )
    assert list_june_files() == files_before


def test_small_batch_spanning_all_months_has_low_write_amplification(warehouse, merge):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.location).rglob("*.parquet")
        )

    patients = [
        {"patient_id": f"P{n}", "signup_at": f"2024-{n % 12 + 1:02}-01"}
        for n in range(1200)
    ]
    appointments = [
        {
            "appointment_id": f"A{n}",
            "patient_id": f"P{n % 1200}",
            "scheduled_at": f"2024-{n % 12 + 1:02}-09",
        }
        for n in range(2400)
    ]
    merge(patients, appointments, gold=[t.DIM_PATIENTS, t.MONTHLY_APPOINTMENTS])
    count_before = count_rows_on_disk()
    next_load = {"load": 2}
    patient_updates = [
        patient | next_load | {"state": "TX"} for patient in patients[:12]
    ]
    merge(
        patient_updates,
        [
            row | next_load | {"patient_id": "P99", "status": "no_show"}
            for row in appointments[:12]
        ],
    )
    assert count_before > 6000 and count_rows_on_disk() - count_before < 80
    january_df = warehouse[t.MONTHLY_APPOINTMENTS].filter("month = '2024-01-01'")
    assert_rows_equal(january_df, [(date(2024, 1, 1), 200, 199, 0, 1, 0.5, 19900, 101)])


def test_reassigned_appointment_updates_both_patients_and_year_rollover_updates_all(
    merge,
):
    def merge_and_diff(**batch):
        changes_df = merge(**batch)[t.DIM_PATIENTS]
        return changes_df.select(
            "patient_id", "after.age", "after.total_appointments", change_kind()
        )

    merge([{}, {"patient_id": "P2"}, {"patient_id": "P3"}], [{}], gold=[t.DIM_PATIENTS])
    diff_df = merge_and_diff(
        patients=[{"patient_id": "P3", "load": 2}],
        appointments=[{"patient_id": "P2", "load": 2}],
    )
    assert_rows_equal(diff_df, [("P1", 36, 0, "updated"), ("P2", 36, 1, "updated")])
    assert (
        to_tuples(merge_and_diff(as_of=date(2027, 1, 1)).select("age")) == [(37,)] * 3
    )


def test_lab_file_is_ingested_exactly_once_after_uncommitted_run(spark, warehouse):
    results_df = make_bronze_df(
        spark,
        t.LAB_RESULTS,
        {},
        {},
        {"result_value": "N/A", "_source_file": "unusable.csv"},
    )
    ranges_df = make_bronze_df(spark, t.LAB_RANGES, {})
    append_lab_files(warehouse.draft(), results_df, ranges_df)
    for expected in [(2, 2, 2, 0), (0, 0, 2, 0)]:
        with warehouse.change() as draft:
            append_result = append_lab_files(draft, results_df, ranges_df)
        assert to_tuples(append_result.summary(warehouse.snapshot())) == [expected]


def test_nightly_load_extends_full_build_and_is_idempotent(built, tmp_path):
    # Synthetic data. P9 is the late-arriving patient referenced by the example's orphan appointment A7.
    lines = {
        "patients": "P9,Gil,Lane,m,1980-01-01,TX,,2024-04-01\n",
        "appointments": "A5,P3,Dr. A,Check-up,2024-07-05 10:00:00,no_show,20,79.0\n",
        "lab_results": "L7,P9,Sugar,9.0,%,2024-01-12\n",
    }
    files = {
        f"{entity}/{entity}_night_2.csv": f"{example.header(entity)}\n{line}"
        for entity, line in lines.items()
    }
    delivery_dir = example.write_files(tmp_path / "night", files)
    for expected_counts in ([1, 1, 1], []):
        report = load_delivery(delivery_dir, built, example.AS_OF)
        assert (
            report.succeeded
            and [df.count() for df in report.load.loaded.values()] == expected_counts
        )

    assert built[t.STG_APPOINTMENTS].count() == 7
    rebuilt = ClinicTables(built.__getitem__, example.AS_OF)
    for model in MODELS:
        assert_rows_equal(built[model], rebuilt[model])


def test_nightly_load_handles_new_ranges_schema_evolution_and_malformed_entity(
    built, tmp_path
):
    # Synthetic data, including the deliberately malformed appointment.
    files = {
        "lab_reference_ranges/night_2.csv": "test_name;normal_high\nIron;200\n",
        "patients/night_2.csv": "patient_id,date_of_birth,phone\nP7,1980-01-01,555\n",
        "appointments/night_2.csv": f"{example.header('appointments')}\nA9,P1\n",
    }
    report = load_delivery(
        example.write_files(tmp_path / "night", files), built, example.AS_OF
    )
    assert (
        report.quality.passed
        and not report.succeeded
        and list(report.load.failed) == [t.APPOINTMENTS]
    )
    assert built[t.APPOINTMENTS].count() == 8
    assert_rows_equal(
        built[t.PATIENTS].groupBy("phone").count(), [(None, 6), ("555", 1)]
    )
    assert (
        built[t.STG_LAB_RESULTS].filter("test_name = 'Iron'").first().result_flag
        == "high"
    )
    rebuilt = ClinicTables(built.__getitem__, example.AS_OF)
    for model in MODELS:
        assert_rows_equal(built[model], rebuilt[model])
