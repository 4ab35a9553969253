"""Test streaming jobs with late data, restarts and crashes. All rows and malformed lines are synthetic."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import load_time, make_bronze_df
from tests.comparison import assert_rows_equal, to_tuples
from tests.example import write_files
from wardhouse.models import tables as t
from wardhouse.models.silver import stg_patients
from wardhouse.plans.ingest import INBOX_QUARANTINE, inbox_summary
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming import appointments, inbox, labs, patients
from wardhouse.streaming.sink import read_landing


class LandingZone:
    """A landing folder for the raw rows of one table."""

    def __init__(self, spark, root: Path, table) -> None:
        self._spark = spark
        self._table = table
        self._folder = root / table.name
        self._folder.mkdir()
        self.stream = read_landing(
            spark, str(self._folder), make_bronze_df(spark, table).schema
        )

    def deliver(self, *rows: dict) -> None:
        make_bronze_df(self._spark, self._table, *rows).write.mode("append").parquet(
            str(self._folder)
        )


class FailAfterPublishWarehouse(Warehouse):
    """A warehouse that fails right after publishing, before Spark commits the micro-batch to its checkpoint."""

    def publish(self, draft: Draft) -> None:
        super().publish(draft)
        raise InterruptedError


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path, table)


@pytest.fixture
def with_patient(spark, warehouse) -> Warehouse:
    warehouse.replace(
        t.STG_PATIENTS,
        stg_patients(make_bronze_df(spark, t.PATIENTS, {"email": "ada@example.test"})),
    )
    return warehouse


def run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def crash_and_restart(build_writer, warehouse: Warehouse) -> None:
    with pytest.raises(StreamingQueryException):
        run(
            build_writer(FailAfterPublishWarehouse(warehouse.spark, warehouse.location))
        )
    run(build_writer(warehouse))


def test_csv_files_are_ingested_exactly_once(warehouse, tmp_path):
    crlf_csv = (
        'status,appointment_id\r\ncompleted,A1\r\n\r\n"open,A2\r\ncompleted,A1\r\n'
    )
    folder = write_files(tmp_path / "in", {"desk 1.csv": crlf_csv})
    crash_and_restart(
        lambda target: inbox.ingest_inbox_files(folder, target), warehouse
    )
    header = "\N{BYTE ORDER MARK}APPOINTMENT_ID\n"
    write_files(tmp_path / "in", {"desk 2.csv": f"{header}A3\n{header}A4,extra\n"})
    run(inbox.ingest_inbox_files(folder, warehouse))

    assert_rows_equal(
        inbox_summary(warehouse.snapshot()),
        [("desk 1.csv", 2, 1, 1), ("desk 2.csv", 1, 1, 1)],
    )
    quarantined_df = warehouse[INBOX_QUARANTINE].select(
        "line_id", "line_text", "reason"
    )
    assert_rows_equal(
        quarantined_df,
        [(4, '"open,A2\r', "bad_quotes"), (4, "A4,extra", "wrong_field_count")],
    )


def test_late_patient_version_is_counted_without_overwriting_latest(warehouse, landing):
    source = landing(t.PATIENTS)
    source.deliver({"state": "TX", "load": 2}, {"patient_id": None})
    crash_and_restart(
        lambda target: patients.maintain_latest_patients(source.stream, target),
        warehouse,
    )
    source.deliver({"state": "AK", "load": 1}, {"patient_id": None})
    run(patients.maintain_latest_patients(source.stream, warehouse))
    latest_df = warehouse[patients.LATEST_PATIENTS].select(
        "patient_id", "state", "rows_seen"
    )
    assert_rows_equal(latest_df, [("P1", "TX", 2), (None, "CA", 2)])


def test_orphan_appointment_is_resolved_when_patient_record_arrives(warehouse, landing):
    patient_source = landing(t.PATIENTS)
    appointment_source = landing(t.APPOINTMENTS)

    def run_and_collect_waits():
        run(
            appointments.track_orphans(
                patient_source.stream, appointment_source.stream, warehouse
            )
        )
        return to_tuples(
            warehouse[appointments.APPOINTMENT_WAITS].select(
                "patient_loaded_at", "outcome"
            )
        )

    appointment_source.deliver({"load": 2})
    assert run_and_collect_waits() == [(None, "orphan")]
    patient_source.deliver({"load": 3})
    assert run_and_collect_waits() == [(load_time(3), "resolved_late")]
    patient_source.deliver({"load": 2})
    assert run_and_collect_waits() == []


def test_correction_retracts_previous_version_from_monthly_kpis(with_patient, landing):
    source = landing(t.APPOINTMENTS)
    for rows in (
        [{}, {}],
        [{"scheduled_at": "2024-02-10", "price_usd": "70", "load": 3}],
        [{"load": 2}],
    ):
        source.deliver(*rows)
        run(appointments.maintain_monthly_kpis(source.stream, with_patient))
    assert to_tuples(with_patient[t.MONTHLY_APPOINTMENTS]) == [
        (date(2024, 2, 1), 1, 1, 0, 0, 0.0, 70, 1)
    ]


def test_file_defect_counts_accumulate_across_batches(with_patient, landing):
    source = landing(t.APPOINTMENTS)
    source.deliver({}, {"appointment_id": None, "status": "?", "patient_id": None})
    crash_and_restart(
        lambda target: appointments.monitor_quality(source.stream, target), with_patient
    )
    source.deliver(
        {},
        {
            "scheduled_at": "soon",
            "duration_minutes": "0",
            "price_usd": "free",
            "patient_id": "P9",
        },
    )
    run(appointments.monitor_quality(source.stream, with_patient))
    assert to_tuples(with_patient[appointments.FILE_DEFECTS]) == [
        ("file.csv", 4, 1, 1, 1, 1, 1, 2, 2)
    ]


def test_lab_alerts_skip_duplicates_but_include_amended_values(
    spark, with_patient, landing
):
    source = landing(t.LAB_RESULTS)
    ranges_df = make_bronze_df(spark, t.LAB_RANGES, {})
    source.deliver(
        {},
        {"result_value": "9"},
        {"result_value": "0"},
        {"result_value": "NaN", "patient_id": None},
    )
    crash_and_restart(
        lambda target: labs.emit_lab_alerts(source.stream, ranges_df, target),
        with_patient,
    )
    source.deliver(*[{"result_value": value} for value in ("9.0", "-0", "8")])
    source.deliver({"result_value": "nan", "patient_id": None})
    run(labs.emit_lab_alerts(source.stream, ranges_df, with_patient))
    alerts_df = with_patient[labs.LAB_ALERTS].select(
        "result_value", "patient_known", "email"
    )
    assert_rows_equal(
        alerts_df,
        [
            *[(value, True, "ada@example.test") for value in (9.0, 0.0, 8.0)],
            (math.nan, False, None),
        ],
    )


def test_lateness_uses_load_time_not_arrival_order(spark, warehouse, landing):
    source = landing(t.LAB_RESULTS)
    ranges_df = make_bronze_df(spark, t.LAB_RANGES, {})
    sunday_result = {"collected_at": "2024-06-09 23:00:00", "result_value": "9"}
    source.deliver(sunday_result | {"load": 24})
    crash_and_restart(
        lambda target: labs.maintain_weekly_metrics(source.stream, ranges_df, target),
        warehouse,
    )
    assert to_tuples(warehouse[labs.WEEKLY_LAB_RESULTS]) == [
        ("Sugar", date(2024, 6, 3), 0, 0, None, 1)
    ]
    source.deliver(sunday_result | {"load": 23})
    run(labs.maintain_weekly_metrics(source.stream, ranges_df, warehouse))
    assert to_tuples(warehouse[labs.WEEKLY_LAB_RESULTS]) == [
        ("Sugar", date(2024, 6, 3), 1, 1, 100.0, 1)
    ]
