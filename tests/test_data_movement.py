"""Tests for job shuffles and writes when tables are too large to broadcast. All rows are synthetic."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.builders import make_clinic_tables, make_bronze_df
from tests.comparison import assert_rows_equal
from tests.test_streaming import LandingZone, run
from wardhouse.identity.linkage import score_candidates
from wardhouse.identity.matching import get_identity_records
from wardhouse.learning.no_shows import predict_no_shows
from wardhouse.models import tables as t
from wardhouse.models.catalog import open_bronze, materialize_all_layers
from wardhouse.operators.frames import create_local_df
from wardhouse.operators.temporal import count_overlaps
from wardhouse.plans import monthly
from wardhouse.plans.differences import compare_tables
from wardhouse.plans.incremental import merge_appointments, refresh_gold
from wardhouse.plans.publish import quarantine_and_publish
from wardhouse.plans.retention import purge_expired
from wardhouse.quality.ledger import removed_appointments
from wardhouse.session import settings
from wardhouse.sources.exports import export_csv, read_export
from wardhouse.sources.scratch import materialize
from wardhouse.streaming.appointments import (
    APPOINTMENT_WAITS,
    count_defects,
    track_orphans,
)


class RecordedWrite(NamedTuple):
    """A captured write: its output `path`, its `columns`, and the schemas of the `shuffles` in its plan."""

    path: str
    columns: list[str]
    shuffles: list[str]


def get_shuffles(df: DataFrame) -> list[str]:
    def iter_exchange_schemas(node) -> Iterator[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for index in range(node.children().size()):
            yield from iter_exchange_schemas(node.children().apply(index))

    return list(iter_exchange_schemas(df._jdf.queryExecution().executedPlan()))


def count_shuffles(writes: list[RecordedWrite], *columns: str) -> int:
    return sum(
        all(column in shuffle for column in columns)
        for write in writes
        for shuffle in write.shuffles
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write bronze data: 2,000 patients with one appointment and one lab result each, plus two orphan appointments."""
    root = tmp_path_factory.mktemp("movement")
    base_rows = [
        {"patient_id": f"P{n}", "appointment_id": f"A{n}", "result_id": f"L{n}"}
        for n in range(2000)
    ]
    orphans = [
        {"appointment_id": "B1", "patient_id": "nobody"},
        {"appointment_id": None, "patient_id": None},
    ]
    rows_by_table = {
        t.PATIENTS: base_rows,
        t.APPOINTMENTS: base_rows + orphans,
        t.LAB_RESULTS: base_rows,
        t.LAB_RANGES: [{}],
    }
    for table, rows in rows_by_table.items():
        make_bronze_df(spark, table, *rows).write.parquet(
            f"{root}/{table.name}.parquet"
        )
    return str(root)


@pytest.fixture
def tables(spark, folder):
    return open_bronze(spark, folder)


@pytest.fixture
def writes(spark, monkeypatch) -> Iterator[list[RecordedWrite]]:
    """Record every Parquet write in a test, with the broadcast threshold lowered to fit only a few keys."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        recorded_writes.append(
            RecordedWrite(path, writer._df.columns, get_shuffles(writer._df))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 2000}):
        yield recorded_writes


def test_large_batch_is_shuffled_once_and_restores_removed_appointment(
    spark, warehouse, tables, writes
):
    draft = warehouse.draft()

    def merge_batch(batch_df: DataFrame) -> None:
        changes = merge_appointments(draft, batch_df, tables[t.STG_PATIENTS])
        refresh_gold(
            draft, {t.STG_APPOINTMENTS: changes}, create=[t.MONTHLY_APPOINTMENTS]
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        merge_batch(tables[t.APPOINTMENTS].filter("length(appointment_id) = 2"))
        merge_batch(
            make_bronze_df(spark, t.APPOINTMENTS, {"patient_id": "nobody", "load": 2})
        )
    previous_dirs = draft.folders(t.STG_APPOINTMENTS)
    tables[t.APPOINTMENTS] = tables[t.APPOINTMENTS].unionByName(
        make_bronze_df(spark, t.APPOINTMENTS, {"load": 3})
    )
    merge_batch(tables[t.APPOINTMENTS])
    assert count_shuffles(writes, "before:", "after:", "provider_name") == 0
    assert set(previous_dirs) < set(draft.folders(t.STG_APPOINTMENTS))
    for model in (t.STG_APPOINTMENTS, t.MONTHLY_APPOINTMENTS):
        assert_rows_equal(draft[model], tables[model])


def test_orphan_tracking_uses_no_state_store_and_ignores_stale_versions(
    spark, warehouse, tmp_path
):
    patient_zone = LandingZone(spark, tmp_path, t.PATIENTS)
    appointment_zone = LandingZone(spark, tmp_path, t.APPOINTMENTS)
    early_rows = [
        {"appointment_id": None, "patient_id": "Q1"},
        {"appointment_id": "A2", "patient_id": "Q2"},
    ]
    later_rows = [
        {"patient_id": "Q1", "load": 2},
        {"appointment_id": None, "load": 2},
        early_rows[0] | {"appointment_id": "A3"},
    ]
    steps = [
        (
            [{"patient_id": f"P{n}"} for n in range(20)],
            [{"load": 3}, *early_rows],
            [(None, "orphan"), ("A2", "orphan")],
        ),
        (
            [{"patient_id": "Q2", "load": 2}],
            later_rows,
            [("A2", "resolved_late"), ("A3", "orphan")],
        ),
    ]
    for patient_rows, appointment_rows, expected in steps:
        patient_zone.deliver(*patient_rows)
        appointment_zone.deliver(*appointment_rows)
        run(track_orphans(patient_zone.stream, appointment_zone.stream, warehouse))
        assert_rows_equal(
            warehouse[APPOINTMENT_WAITS].select("appointment_id", "outcome"), expected
        )
    assert not list(tmp_path.glob("warehouse/_streams/*/state"))


def test_full_appointment_rows_are_shuffled_once_by_build_and_never_by_purge(
    spark, tables, writes
):
    expired_row = {
        "patient_id": "old",
        "appointment_id": "C1",
        "signup_at": "2020-01-01",
        "scheduled_at": "2020-01-02",
    }
    extra_rows = {
        t.PATIENTS: [expired_row],
        t.APPOINTMENTS: [{"appointment_id": "C1"}, expired_row | {"load": 2}],
    }
    tables.update(
        {
            table: tables[table].unionByName(make_bronze_df(spark, table, *rows))
            for table, rows in extra_rows.items()
        }
    )
    summary_df = purge_expired(
        materialize_all_layers(spark, tables), date(2021, 1, 1)
    ).summary
    assert count_shuffles(writes, "provider_name") == 1
    assert_rows_equal(
        summary_df.filter("table_name = 'appointments'"),
        [("bronze", "appointments", 2004, 2002, 0, None)],
    )


def test_initial_load_writes_directly_to_silver_and_holds_orphans(
    spark, warehouse, tables, writes
):
    draft = warehouse.draft()
    corrections_df = make_bronze_df(
        spark,
        t.APPOINTMENTS,
        {"patient_id": "nobody", "load": 2},
        {"appointment_id": "B1", "load": 2},
    )
    changes = merge_appointments(
        draft,
        tables[t.APPOINTMENTS].unionByName(corrections_df),
        tables[t.STG_PATIENTS],
    )
    assert changes.count() == 2000
    assert not any("after" in write.columns for write in writes)
    assert_rows_equal(
        draft[t.HELD_APPOINTMENTS].select("appointment_id", "patient_id"),
        [("A1", "nobody"), (None, None)],
    )


def test_lookup_of_mostly_new_keys_does_not_shuffle_stored_rows(
    spark, warehouse, tables, writes
):
    warehouse.replace(t.STG_APPOINTMENTS, tables[t.STG_APPOINTMENTS])
    keys_df = spark.range(1999, 9000).selectExpr("concat('A', id) AS appointment_id")
    matched_df = warehouse.snapshot().read_keys(t.STG_APPOINTMENTS, keys_df)
    assert not get_shuffles(matched_df)
    assert_rows_equal(
        matched_df.select("appointment_id", "patient_id"), [("A1999", "P1999")]
    )


def test_monthly_merge_receives_one_row_per_month(
    spark, warehouse, tables, monkeypatch
):
    draft = warehouse.draft()
    incoming_counts = {}
    original_resolve = monthly.merge.resolve

    def count_and_resolve(draft, table, incoming_df, *args):
        incoming_counts[table] = incoming_df.count()
        return original_resolve(draft, table, incoming_df, *args)

    monkeypatch.setattr(monthly.merge, "resolve", count_and_resolve)
    for batch_df in (make_bronze_df(spark, t.APPOINTMENTS, {}), tables[t.APPOINTMENTS]):
        monthly.refresh_months(
            draft, merge_appointments(draft, batch_df, tables[t.STG_PATIENTS])
        )
    assert incoming_counts[t.MONTHLY_APPOINTMENTS] == 1
    assert_rows_equal(
        draft[t.MONTHLY_APPOINTMENTS],
        [(date(2024, 1, 1), 2000, 2000, 0, 0, 0.0, 200_000, 2000)],
    )


def test_export_splits_large_partition_into_files_for_parallel_reads(spark, tmp_path):
    export_csv(spark.range(600_000, numPartitions=1), str(tmp_path))
    partition_counts_df = (
        read_export(spark, str(tmp_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert_rows_equal(partition_counts_df.select("count"), [(500_000,), (100_000,)])


def test_count_overlaps_avoids_join_and_gives_same_counts_for_skewed_days(spark):
    hour_spans = [
        ("a", 1, 3),
        ("a", 1, 3),
        ("a", 3, 30),
        ("a", 2, 4),
        ("a", 29, 31),
        ("b", 1, 2),
        (None, 1, 2),
    ]
    rows = [
        (key, *[datetime(2024, 1, 1) + timedelta(hours=hour) for hour in span])
        for key, *span in hour_spans
    ]
    intervals_df = create_local_df(
        spark, rows, "key string, opened timestamp_ntz, closed timestamp_ntz"
    )
    expected = [
        (*row, count) for row, count in zip(rows, [2, 2, 2, 3, 1, 0, None], strict=True)
    ]
    overlaps_df = count_overlaps(intervals_df, ["key"], "opened", "closed", "overlaps")
    assert "Join" not in overlaps_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(overlaps_df, expected)
    assert_rows_equal(
        count_overlaps(
            intervals_df, ["key"], "opened", "closed", "overlaps", crowded_day=3
        ),
        expected,
    )


def test_snapshot_comparison_skips_shared_rows(spark, warehouse, tables):
    for table in (t.APPOINTMENTS, t.STG_APPOINTMENTS):
        warehouse.replace(table, tables[table])
    for price in (2, 3):
        before = warehouse.snapshot()
        batch_df = make_bronze_df(
            spark,
            t.APPOINTMENTS,
            {"price_usd": str(price), "load": price},
            {"appointment_id": f"C{price}"},
        )
        with warehouse.change() as after:
            merge_appointments(after, batch_df, tables[t.STG_PATIENTS])
            after.append(t.APPOINTMENTS, batch_df)
    assert [
        after.read_unshared(table, before).count()
        for table in (t.APPOINTMENTS, t.STG_APPOINTMENTS)
    ] == [2, 3]
    expected = [
        ("bronze", 2004, 2006, 2, 0, None),
        ("silver", 2001, 2002, 2, 1, 200_103),
    ]
    assert_rows_equal(compare_tables(before, after).drop("table_name"), expected)


def test_quarantine_adds_no_full_row_shuffle(warehouse, tables, writes):
    assert quarantine_and_publish(tables, warehouse, tables.as_of).quality.passed
    assert count_shuffles(writes, "provider_name") == 1
    assert count_shuffles(writes, "result_id", "result_value") == 0


def test_no_show_prediction_computes_silver_once_and_does_not_shuffle_rows_by_provider(
    spark, tables, writes
):
    extra_df = make_bronze_df(
        spark, t.APPOINTMENTS, {"appointment_id": "C1", "scheduled_at": "2025-11-01"}
    )
    tables[t.APPOINTMENTS] = tables[t.APPOINTMENTS].unionByName(extra_df)
    scored_df = predict_no_shows(tables)
    assert sum("weekday" in shuffle for shuffle in get_shuffles(scored_df)) == 0
    assert count_shuffles(writes, "price_usd") == 1
    assert_rows_equal(scored_df.select("appointment_id", "no_show"), [("C1", False)])


def test_defects_are_counted_per_file_without_grouping_by_patient(tables, writes):
    counts_df = count_defects(tables[t.APPOINTMENTS], tables[t.STG_PATIENTS])
    assert not any("patient_id" in shuffle for shuffle in get_shuffles(counts_df))
    assert_rows_equal(counts_df, [("file.csv", 2002, 1, 0, 0, 0, 0, 2, 2000)])


def test_ledger_finds_orphans_without_shuffling_appointments_by_patient(tables, writes):
    assert_rows_equal(
        removed_appointments(tables).select("row_key", "reason"),
        [("B1", "orphan"), (None, "orphan")],
    )
    assert count_shuffles(writes, "row_key", "patient_id") == 0


def test_records_are_not_shuffled_for_singleton_blocks(spark, writes):
    patients = [
        {
            "patient_id": f"P{n}",
            "last_name": f"{n}" * 9,
            "date_of_birth": f"199{n}-01-01",
        }
        for n in range(9)
    ]
    records_df = get_identity_records(
        make_clinic_tables(
            spark,
            patients=[*patients, patients[0] | {"patient_id": "P9", "state": "TX"}],
        )
    )
    records_df = materialize(
        records_df.withColumn("date_of_birth", records_df.date_of_birth.cast("string"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert [
            sorted(pair)
            for pair in score_candidates(records_df).select("a", "b").collect()
        ] == [["P0", "P9"]]
    (members_write,) = [
        write for write in writes if write.columns == ["group", "member"]
    ]
    assert count_shuffles([members_write], "group:", "last_name") == 0
