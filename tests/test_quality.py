"""Test every quality rule against invalid data. Rows are built directly because cleaning cannot produce most of them."""

from datetime import date

from wardhouse.models import tables as t
from wardhouse.operators.frames import create_local_df
from wardhouse.quality.rules import CLINIC_RULES, count_failures, evaluate_rules


def test_each_rule_counts_its_violations(spark):
    month = date(2025, 1, 1)
    invalid_tables = {
        t.STG_PATIENTS: (
            "patient_id string, gender string, date_of_birth date",
            [
                ("P1", "M", month),
                ("P1", "M", month),
                ("P1", "", month),
                (None, None, None),
                (None, "male", month),
            ],
        ),
        t.STG_APPOINTMENTS: (
            "appointment_id string, patient_id string, status string",
            [
                ("A1", "P9", "completed"),
                ("A1", "P9", "late"),
                (None, None, None),
                ("", "P1", "no_show"),
            ],
        ),
        t.STG_LAB_RESULTS: (
            "result_id string, result_value double, result_flag string",
            [("L1", 1.0, "odd"), ("L1", float("nan"), "high"), (None, None, None)],
        ),
        t.DIM_PATIENTS: (
            "patient_id string, age_group string",
            [("P1", "0-17"), ("P1", "60+"), (None, None)],
        ),
        t.MONTHLY_APPOINTMENTS: (
            "month date, revenue_usd int, no_show_rate_pct double",
            [(month, -1, 100.1), (month, 0, 100.0), (None, None, None)],
        ),
        t.MONTHLY_LAB_RESULTS: (
            "month date, abnormal_rate_pct double",
            [(month, -0.1), (month, 0.0), (month, float("nan"))],
        ),
    }
    report = evaluate_rules(
        {
            table: create_local_df(spark, rows, schema)
            for table, (schema, rows) in invalid_tables.items()
        }
    )

    count_overrides = {
        "stg_patients.patient_id.not_null": 2,
        "stg_patients.gender.accepted_values": 2,
        "stg_appointments.patient_id.relationships": 2,
        "rates_between_0_and_100": 3,
    }
    assert not report.passed
    assert report.failures == {
        rule: count_overrides.get(rule.name, 1) for rule in CLINIC_RULES
    }


def test_rules_scan_each_table_once_without_joins(built):
    plan = (
        count_failures(built.snapshot(), CLINIC_RULES)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        6,
        2,
        0,
    )
