"""Tests for the full build and related jobs on the hand-computed example. The invalid rows are synthetic."""

from datetime import date

import pytest

from tests import example
from tests.builders import make_clinic_tables, make_bronze_df
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.cli.commands import main
from wardhouse.models import tables as t
from wardhouse.models.catalog import MODELS
from wardhouse.plans.analysis import answer_business_questions, run_analysis
from wardhouse.plans.backfill import reflag_lab_results
from wardhouse.plans.build import build_warehouse
from wardhouse.plans.ingest import describe_bronze, load_bronze
from wardhouse.plans.nightly import UnfinishedBuild, load_delivery
from wardhouse.plans.publish import quarantine_and_publish, quarantine_table
from wardhouse.sources.exports import read_export
from wardhouse.sources.warehouse import Draft, Warehouse


def test_example_builds_and_passes_all_rules(example_build):
    _, report = example_build
    assert report.succeeded
    assert list(report.failures.values()) == [0] * 21
    assert to_tuples(report.table_summary()) == [
        ("bronze", "appointments", "ok", 8),
        ("bronze", "lab_reference_ranges", "ok", 2),
        ("bronze", "lab_results", "ok", 6),
        ("bronze", "patients", "ok", 6),
        ("silver", "stg_appointments", "ok", 6),
        ("silver", "stg_lab_results", "ok", 5),
        ("silver", "stg_patients", "ok", 5),
        ("gold", "agg_lab_results_by_test", "ok", 3),
        ("gold", "agg_monthly_appointments", "ok", 4),
        ("gold", "dim_patients", "ok", 5),
    ]


def test_gold_tables_match_hand_computed_values(built):
    patients_df = built[t.DIM_PATIENTS].drop(
        "last_name", "signup_at", "first_appointment_at", "last_appointment_at"
    )
    assert sorted(to_tuples(patients_df)) == [
        ("P1", "Ada", "female", "CA", 30, "30-44", 2, 1, 149),
        ("P2", "Mary ann", "female", "CA", 44, "30-44", 2, 1, 149),
        ("P3", "Cy", "unknown", "TX", 59, "45-59", 2, 2, 138),
        ("P4", "Di", "male", "CA", 29, "18-29", 0, 0, 0),
        ("P5", "Ed", "male", "CA", 60, "60+", 0, 0, 0),
    ]
    assert sorted(to_tuples(built[t.MONTHLY_APPOINTMENTS])) == [
        (date(2024, 1, 1), 3, 2, 0, 1, 33.3, 298, 2),
        (date(2024, 2, 1), 1, 0, 1, 0, 0.0, 0, 1),
        (date(2024, 4, 1), 1, 1, 0, 0, 0.0, 79, 1),
        (date(2024, 5, 1), 1, 1, 0, 0, 0.0, 59, 1),
    ]
    assert sorted(to_tuples(built[t.MONTHLY_LAB_RESULTS])) == [
        ("Iron", "ng/mL", date(2024, 2, 1), 1, 900.0, 0, 0, 0.0),
        ("Sugar", "%", date(2024, 1, 1), 2, 5.7, 0, 1, 50.0),
        ("Vitamin", "ng/mL", date(2024, 2, 1), 2, 29.5, 1, 0, 50.0),
    ]


def test_business_reports_are_exported_sorted_without_modifying_warehouse(
    spark, built, tmp_path
):
    def read_report(name: str, *columns: str) -> list[tuple]:
        return to_tuples(read_export(spark, f"{tmp_path}/out/{name}").select(*columns))

    version = built.version()
    assert [
        count
        for *_, count in to_tuples(answer_business_questions(built, f"{tmp_path}/out"))
    ] == [2, 4, 5, 3]
    assert read_report("provider_no_show_rate", "*") == [
        ("Dr. B", "3", "33.3"),
        ("Dr. A", "3", "0.0"),
    ]
    assert read_report("revenue_growth", "growth_pct") == [
        (None,),
        ("-100.0",),
        (None,),
        ("-25.3",),
    ]
    expected_ranks = [("P1", "1"), ("P2", "1"), ("P4", "3"), ("P5", "3"), ("P3", "1")]
    assert (
        read_report("top_patients_by_state", "patient_id", "rank_in_state")
        == expected_ranks
    )
    expected_rates = [("Iron", "0.0"), ("Sugar", "50.0"), ("Vitamin", "100.0")]
    assert (
        read_report("abnormal_by_test_and_age", "test_name", "abnormal_rate_pct")
        == expected_rates
    )
    assert built.version() == version


def test_analysis_returns_headline_metrics_and_exports_reports(spark, built, tmp_path):
    assert to_tuples(run_analysis(spark, built.snapshot(), f"{tmp_path}/out")) == [
        (436, "January 2024", 16.7)
    ]
    audit_df = read_export(spark, f"{tmp_path}/out/cleaning_audit").select(
        "table_name", "removed", "removed_pct"
    )
    assert_rows_equal(
        audit_df,
        [
            ("patients", "1", "16.7"),
            ("appointments", "2", "25.0"),
            ("lab_results", "1", "16.7"),
        ],
    )
    assert read_export(spark, f"{tmp_path}/out/tables").count() == 10
    abnormal_rates_df = read_export(spark, f"{tmp_path}/out/abnormal_by_test")
    assert to_tuples(abnormal_rates_df) == [
        ("Sugar", "2", "50.0"),
        ("Vitamin", "2", "50.0"),
        ("Iron", "1", "0.0"),
    ]


def test_failed_rule_skips_only_downstream_models(built, tmp_path):
    before = built.snapshot()
    export_dir = example.write_export(
        tmp_path / "raw", appointments="A8,P1,Dr. A,Intake,2024-06-01,no-show,30,1\n"
    )
    report = build_warehouse(export_dir, built, example.AS_OF)
    assert not report.succeeded
    assert [report.status(model) for model in MODELS] == [
        "ok",
        "failed",
        "ok",
        "skipped",
        "skipped",
        "ok",
    ]
    assert built[t.STG_APPOINTMENTS].count() == 7
    assert built.snapshot().folders(t.DIM_PATIENTS) == before.folders(t.DIM_PATIENTS)
    nodes = {
        node: (status, count)
        for node, _, status, count in to_tuples(report.node_summary())
    }
    assert nodes["stg_appointments.status.not_null"] == ("fail", 1)
    assert nodes["rates_between_0_and_100"] == ("skipped", None)


def test_models_are_not_built_from_stale_or_incomplete_bronze_table(built, tmp_path):
    export_dir = example.write_export(tmp_path / "raw", patients="P6,cut short\n")
    example.write_files(
        tmp_path / "raw",
        {"lab_reference_ranges.csv": "test_name,normal_low\nSugar,4\n"},
    )
    report = build_warehouse(export_dir, built, example.AS_OF)
    assert (report.status(t.PATIENTS), report.status(t.LAB_RANGES)) == ("failed", "ok")
    assert {report.status(model) for model in MODELS} == {"skipped"}
    assert built[t.PATIENTS].count() == 6
    with pytest.raises(UnfinishedBuild):
        load_delivery(export_dir, built, example.AS_OF)


def test_load_bronze_raises_when_no_csv_files_found(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        load_bronze(
            example.write_files(tmp_path / "raw", {"readme.txt": "hello"}), warehouse
        )


def test_control_totals_include_empty_tables(spark, warehouse, tmp_path):
    files = {
        "notes/1.csv": "id,text\n1,é😀\n",
        "notes/2.csv": "id\n22\n",
        "empty.csv": "id\n",
    }
    load_result = load_bronze(example.write_files(tmp_path / "raw", files), warehouse)
    expected_totals = [
        ("notes", "id", 2, 0, 3, 2, 1),
        ("notes", "text", 2, 1, 2, 2, 1),
        ("empty", "id", 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(describe_bronze(spark, load_result.loaded), expected_totals)


class FailBeforePublishWarehouse(Warehouse):
    """Warehouse that fails after writing the silver appointments but before publishing them."""

    def publish(self, draft: Draft) -> None:
        if t.STG_APPOINTMENTS in draft:
            raise InterruptedError
        super().publish(draft)


def test_resumed_build_reuses_completed_tables_only_if_source_files_are_unchanged(
    spark, warehouse, built, tmp_path
):
    export_dir = example.write_export(tmp_path / "raw")
    with pytest.raises(InterruptedError):
        build_warehouse(
            export_dir,
            FailBeforePublishWarehouse(spark, warehouse.location),
            example.AS_OF,
        )

    report = build_warehouse(export_dir, warehouse, example.AS_OF, resume=True)
    assert report.succeeded
    assert report.stored.keys() - report.reused == {
        t.STG_APPOINTMENTS,
        t.DIM_PATIENTS,
        t.MONTHLY_APPOINTMENTS,
    }
    for table, expected_df in built.snapshot().items():
        assert_rows_equal(
            warehouse[table].drop("_ingested_at"), expected_df.drop("_ingested_at")
        )

    example.write_export(
        tmp_path / "raw", patients="P6,Flo,Hart,f,2000-01-01,CA,,2024-01-06\n"
    )
    assert not build_warehouse(export_dir, warehouse, example.AS_OF, resume=True).reused
    assert warehouse[t.DIM_PATIENTS].count() == 6


def test_invalid_rows_are_quarantined_with_all_reasons(spark, warehouse):
    bronze = make_clinic_tables(
        spark,
        patients=[{}, {"patient_id": "P2", "date_of_birth": "unknown"}],
        appointments=[{}, {"appointment_id": "A2", "patient_id": "P2", "status": "?"}],
        lab_results=[{}, {}, {"result_id": "L2"}],
    )
    assert quarantine_and_publish(bronze, warehouse, example.AS_OF).quality.passed
    assert [warehouse[model].count() for model in MODELS] == [1] * 6
    quarantined_df = warehouse[quarantine_table(t.STG_APPOINTMENTS)].select(
        "appointment_id", "reasons"
    )
    assert to_tuples(quarantined_df) == [("A2", "missing_status,quarantined_patient")]


def test_nothing_is_published_if_rule_fails_after_quarantine(spark, built):
    before = built.snapshot()
    refund_only = make_clinic_tables(
        spark, patients=[{}], appointments=[{"price_usd": "-5"}]
    )
    assert not quarantine_and_publish(refund_only, built, example.AS_OF).quality.passed
    assert all(
        built.snapshot().folders(model) == before.folders(model) for model in MODELS
    )


def test_revised_reference_ranges_update_flags_in_silver_and_gold(spark, built):
    changed_df = reflag_lab_results(
        built,
        make_bronze_df(
            spark, t.LAB_RANGES, {"test_name": "Iron", "normal_high": "200"}
        ),
    )
    expected_flags = [
        ("L2", "high", "normal"),
        ("L3", "low", "normal"),
        ("L6", "normal", "high"),
    ]
    assert_rows_equal(
        changed_df.select("result_id", "old_flag", "new_flag"), expected_flags
    )
    rates_df = built[t.MONTHLY_LAB_RESULTS].select("test_name", "abnormal_rate_pct")
    assert_rows_equal(rates_df, [("Iron", 100.0), ("Sugar", 0.0), ("Vitamin", 0.0)])


def test_cli_returns_nonzero_exit_code_on_failure(built, tmp_path):
    assert main(["check", built.location]) == 0
    export_dir = example.write_export(
        tmp_path / "raw", patients="P6,Flo,Hart,f,31/02/1980,CA,,2024-01-06\n"
    )
    assert main(["build", built.location, export_dir, "--as-of", "2026-01-01"]) == 1
    assert main(["check", built.location]) == 1
    assert main(["show", built.location, "gold.nothing"]) == 1


def test_cli_runs_sql_and_exports_reports(spark, built, tmp_path, capsys):
    assert (
        main(
            [
                "sql",
                built.location,
                "SELECT sum(revenue_usd) FROM gold.agg_monthly_appointments",
            ]
        )
        == 0
    )
    assert "436.00" in capsys.readouterr().out
    assert (
        main(["report", built.location, "headlines", "--output", f"{tmp_path}/out"])
        == 0
    )
    assert to_tuples(read_export(spark, f"{tmp_path}/out")) == [
        ("436", "January 2024", "16.7")
    ]


def test_semicolon_delimited_export_builds_same_warehouse(built, warehouse, tmp_path):
    files = {
        f"{entity}.csv": text.replace(",", ";")
        for entity, text in example.FILES.items()
    }
    assert build_warehouse(
        example.write_files(tmp_path / "raw", files), warehouse, example.AS_OF
    ).succeeded
    for table, expected_df in built.snapshot().items():
        assert_rows_equal(
            warehouse[table].drop("_ingested_at"), expected_df.drop("_ingested_at")
        )
