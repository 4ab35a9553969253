"""Test SQL scripts, retention purges and extracts on the example dataset. Extra rows and secrets are synthetic."""

import hmac
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import example
from tests.builders import make_clinic_tables, evaluate
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.cli.commands import SECRET_ENV_VAR, main
from wardhouse.functions.hashing import hmac_sha256
from wardhouse.models import tables as t
from wardhouse.models.catalog import (
    MODELS,
    ClinicTables,
    open_bronze,
    materialize_all_layers,
)
from wardhouse.plans.extract import release_extract
from wardhouse.plans.retention import find_expired_patients, purge_expired
from wardhouse.plans.scripts import run_script, split_statements
from wardhouse.quality.ledger import write_ledger
from wardhouse.sources.exports import read_export


def test_split_statements_ignores_semicolons_in_comments_and_quotes():
    statements = [
        "-- a; it's\nSELECT ';', `a;b` /* ; */",
        r"""SELECT "it's; -- fine", 'a\';', r'\'""",
        "SELECT 1--2",
    ]
    assert (
        split_statements(";; /* only; a comment */ ;\n".join(statements)) == statements
    )


def test_script_exports_ordered_results_and_stops_at_first_failure(
    spark, built, tmp_path, caplog
):
    (script := tmp_path / "script.sql").write_text(
        """CREATE OR REPLACE TEMPORARY VIEW payers AS SELECT * FROM gold.dim_patients WHERE lifetime_revenue_usd > 0;
        SELECT patient_id, lifetime_revenue_usd AS paid FROM payers ORDER BY patient_id DESC;
        SELECT nothing FROM bronze.patients;
        SELECT 1"""
    )
    run = run_script(built, str(script), f"{tmp_path}/out")
    assert (list(run.results), run.failed) == (
        [2],
        3,
    ) and "Statement 3 failed" in caplog.text
    expected = [("P3", "138.00"), ("P2", "149.00"), ("P1", "149.00")]
    assert to_tuples(read_export(spark, f"{tmp_path}/out/statement_2")) == expected
    assert_rows_equal(
        run.cells().filter("row_no = 3"),
        [(2, 3, "patient_id", "P1"), (2, 3, "paid", "149.00")],
    )
    assert main(["script", built.location, str(script), f"{tmp_path}/out"]) == 1


def test_purge_hard_deletes_expired_patients_and_is_idempotent(spark):
    # OLD has expired. A1 was reassigned from BUSY to OLD and must not revert to BUSY; A2 was reassigned to BUSY.
    tables = make_clinic_tables(
        spark,
        patients=[
            *[
                {"patient_id": patient_id}
                for patient_id in (" OLD", "OLD", "BUSY", "TESTED")
            ],
            {"patient_id": "UNDATED", "signup_at": None},
        ],
        appointments=[
            {"appointment_id": "A1", "patient_id": "BUSY"},
            {"appointment_id": "A1 ", "patient_id": "OLD", "load": 2},
            {"appointment_id": "A2", "patient_id": "OLD"},
            {"appointment_id": "A2", "patient_id": "BUSY", "load": 2},
            {
                "appointment_id": "A3",
                "patient_id": "BUSY",
                "scheduled_at": "2024-07-01",
                "status": "cancelled",
            },
        ],
        lab_results=[
            {"patient_id": "OLD"},
            {"patient_id": "TESTED", "collected_at": "2025-01-01"},
            {},
        ],
        lab_reference_ranges=[{}],
    )
    warehouse = materialize_all_layers(spark, tables)
    write_ledger(warehouse.snapshot(), warehouse)
    purge = purge_expired(warehouse, date(2024, 7, 1))
    assert_rows_equal(
        purge.summary.drop("layer"),
        [
            ("patients", 5, 3, 0, None),
            ("appointments", 5, 2, 0, None),
            ("lab_results", 3, 2, 0, None),
            ("lab_reference_ranges", 1, 1, 0, None),
            ("stg_patients", 4, 3, 0, None),
            ("stg_appointments", 3, 2, 0, 100),
            ("stg_lab_results", 3, 2, 0, None),
            ("dim_patients", 4, 3, 0, 100),
            ("agg_monthly_appointments", 2, 2, 1, 100),
            ("agg_lab_results_by_test", 2, 2, 1, None),
        ],
    )
    files = list(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))
    assert (
        files
        and not purge.leftovers
        and not any("OLD" in str(pq.read_table(file).to_pylist()) for file in files)
    )
    with pytest.raises(LookupError, match="erased"):
        warehouse.snapshot(1)

    rerun_summary_df = purge_expired(warehouse, date(2024, 7, 1)).summary
    assert rerun_summary_df.filter(
        "rows_before != rows_after OR rows_changed > 0"
    ).isEmpty()
    rebuilt = ClinicTables(warehouse.__getitem__, example.AS_OF)
    for model in MODELS:
        assert_rows_equal(warehouse[model], rebuilt[model])


def test_purge_of_edge_case_data_matches_full_rebuild(spark, awkward_folder):
    warehouse = materialize_all_layers(spark, open_bronze(spark, awkward_folder))
    cutoff = date(2025, 6, 1)
    assert not find_expired_patients(warehouse.snapshot(), cutoff).isEmpty()
    purge_expired(warehouse, cutoff)
    rebuilt = ClinicTables(warehouse.__getitem__, example.AS_OF)
    for model in MODELS:
        assert_rows_equal(warehouse[model], rebuilt[model])
    assert find_expired_patients(rebuilt, cutoff).isEmpty()


def test_purge_lists_folders_from_previous_runs_without_deleting_them(built, capsys):
    (previous_folder,) = built.snapshot().folders(t.PATIENTS)
    assert main(["purge", built.location, "2024-03-01"]) == 1
    assert (
        previous_folder in capsys.readouterr().out
        and Path(built.location, previous_folder).exists()
    )
    assert to_tuples(built[t.PATIENTS].select("patient_id")) == [("P3",)]


@pytest.mark.parametrize("secret", ["short", "long" * 30])
def test_hmac_sha256_matches_standard_library(spark, secret):
    expected = hmac.digest(secret.encode(), "é1".encode(), "sha256").hex()
    assert evaluate(
        spark, lambda col: hmac_sha256(secret, col), ["é1", None], ["string"]
    ) == [expected, None]


def test_extract_masks_state_for_small_groups_and_suppresses_remaining_small_groups(
    spark, tmp_path
):
    people = [
        ("f", "CA"),
        ("f", "CA"),
        ("f", "TX"),
        ("f", None),
        ("m", "CA"),
        ("m", "CA"),
    ]
    tables = make_clinic_tables(
        spark,
        patients=[
            {"patient_id": f"P{n}", "gender": sex, "state": state}
            for n, (sex, state) in enumerate(people)
        ],
        appointments=[
            {"appointment_id": f"A{n}", "patient_id": f"P{n}"} for n in (0, 1, 2, 4)
        ],
        lab_results=[{"patient_id": "P3"}, {"patient_id": "P3"}, {"patient_id": "P9"}],
    )
    january = date(2024, 1, 1)
    visit = ("appointment", january, "Intake", "completed", None)
    lab = ("lab_result", january, "Sugar", "normal", 5.0)
    released = [
        ("P0", "CA", visit),
        ("P1", "CA", visit),
        ("P2", "*", visit),
        ("P3", "*", lab),
        ("P3", "*", lab),
    ]
    release_extract(tables, str(tmp_path), "earlier", least_group=1)
    release_extract(tables, str(tmp_path), "secret", least_group=2)
    expected = [
        (
            hmac.digest(b"secret", patient_id.encode(), "sha256").hex(),
            "female",
            "30-44",
            state,
            *event,
        )
        for patient_id, state, event in released
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path)), expected)


def test_extract_command_requires_secret(spark, built, tmp_path, monkeypatch):
    command = ["extract", built.location, f"{tmp_path}/out", "--least-group", "2"]
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    assert main(command) == 1 and not (tmp_path / "out").exists()
    monkeypatch.setenv(SECRET_ENV_VAR, "secret")
    assert main(command) == 0 and spark.read.parquet(f"{tmp_path}/out").count() == 7
