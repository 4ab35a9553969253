"""Test reports and audits against hand-calculated results, mostly using the example clinic dataset."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_clinic_tables, load_time
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.cli.reports import REPORTS
from wardhouse.models import tables as t
from wardhouse.operators.frames import create_local_df
from wardhouse.quality.ledger import write_ledger
from wardhouse.sources.lines import detect_header_drift
from wardhouse.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2024, month, 1) for month in range(1, 7)
)


@pytest.fixture(scope="module")
def stored(spark, example_build):
    return Warehouse(spark, str(example_build[0])).snapshot()


def with_appointment_ids(*rows: dict) -> list[dict]:
    return [{"appointment_id": f"A{i}"} | row for i, row in enumerate(rows)]


def test_age_group_summary(stored):
    expected = [
        ("18-29", 1, 0.0, 0.0),
        ("30-44", 2, 2.0, 149.0),
        ("45-59", 1, 2.0, 138.0),
        ("60+", 1, 0.0, 0.0),
    ]
    assert_rows_equal(REPORTS["age_group_summary"](stored), expected)


def test_age_group_means_round_half_even_and_include_null_patient_id(spark):
    # One appointment priced at 1.40 across four patient rows gives means of 0.25 and 0.35.
    patients = [{"patient_id": key} for key in ("P1", "P2", "P3", None)]
    tables = make_clinic_tables(
        spark, patients=patients, appointments=[{"price_usd": "1.40"}]
    )
    assert_rows_equal(REPORTS["age_group_summary"](tables), [("30-44", 3, 0.2, 0.4)])


def test_monthly_trend_is_sorted_and_preview_is_limited_to_five_months(spark, stored):
    expected_trend = [
        (JANUARY, 3, 298.0),
        (FEBRUARY, 1, 0.0),
        (APRIL, 1, 79.0),
        (MAY, 1, 59.0),
    ]
    assert to_tuples(REPORTS["monthly_trend"](stored)) == expected_trend
    appointments = with_appointment_ids(
        {"scheduled_at": None},
        *[{"scheduled_at": f"2024-0{n}-15"} for n in range(6, 0, -1)],
    )
    preview_df = REPORTS["monthly_preview"](
        make_clinic_tables(spark, patients=[{}], appointments=appointments)
    )
    assert to_tuples(preview_df) == [
        (month, 1, 1, 0, 0, 0.0, 100, 1)
        for month in (JANUARY, FEBRUARY, MARCH, APRIL, MAY)
    ]


def test_kpi_cube_counts_distinct_patients_at_each_grouping_level(stored):
    cube_rows = to_tuples(REPORTS["kpi_cube"](stored))
    assert [sum(row[0] == level for row in cube_rows) for level in range(8)] == [
        5,
        4,
        5,
        4,
        5,
        2,
        3,
        1,
    ]
    assert {
        (7, None, None, None, 6, 4, 16.7, 436, 3),
        (6, None, None, "Check-up", 2, 1, 50.0, 79, 2),
        (5, None, "CA", None, 4, 2, 25.0, 298, 2),
        (5, None, "TX", None, 2, 2, 0.0, 138, 1),
        (3, JANUARY, None, None, 3, 2, 33.3, 298, 2),
        (0, FEBRUARY, "CA", "Results", 1, 0, 0.0, 0, 1),
    } <= set(cube_rows)


def test_provider_monthly_scorecard(stored):
    assert_rows_equal(
        REPORTS["provider_monthly_scorecard"](stored),
        [
            ("Dr. A", JANUARY, 2, 0.0, 298, 2, 30.0, None, 1),
            ("Dr. A", APRIL, 1, 0.0, 79, 1, 20.0, -73.5, 1),
            ("Dr. B", JANUARY, 1, 100.0, 0, 1, None, None, 2),
            ("Dr. B", FEBRUARY, 1, 0.0, 0, 1, None, None, 1),
            ("Dr. B", MAY, 1, 0.0, 59, 1, 45.0, None, 1),
        ],
    )


def test_no_shows_by_type_weekday_and_hour(stored):
    rows_by_dimension = {
        "appointment_type": [
            ("Intake", 2, 0, 0.0),
            ("Check-up", 2, 1, 50.0),
            ("Results", 2, 0, 0.0),
        ],
        "weekday": [("Wednesday", 2, 0, 0.0), ("Saturday", 1, 1, 100.0)]
        + [(day, 1, 0, 0.0) for day in ("Thursday", "Friday", "Sunday")],
        "hour": [("00", 1, 0, 0.0), ("10", 4, 1, 25.0), ("23", 1, 0, 0.0)],
    }
    expected = [
        (dimension, *row)
        for dimension, rows in rows_by_dimension.items()
        for row in rows
    ]
    assert_rows_equal(REPORTS["no_show_by_type_and_time"](stored), expected)


def test_no_show_recovery_requires_strictly_later_visit_within_thirty_days(spark):
    timestamps = ["2024-03-01 11:59:59", "2024-03-01 12:00:00", "2024-03-20 12:00:00"]
    appointments = with_appointment_ids(
        *[
            {"scheduled_at": ts, "status": "no_show", "price_usd": "40"}
            for ts in timestamps
        ],
        {
            "scheduled_at": "2024-03-31 12:00:00",
            "status": "cancelled",
            "price_usd": None,
        },
        {"scheduled_at": "2024-03-31 12:00:00"},
    )
    recovery_df = REPORTS["no_show_recovery"](
        make_clinic_tables(spark, patients=[{}], appointments=appointments)
    )
    assert_rows_equal(
        recovery_df,
        [(MARCH, "no_show", 3, 2, 66.7, 40), (MARCH, "cancelled", 1, 0, 0.0, 0)],
    )


def test_signup_funnel_and_retention_for_january_cohort(stored):
    assert_rows_equal(
        REPORTS["signup_funnel"](stored), [(JANUARY, 5, 3, 3, 1, (9 + 29 + 93) / 3)]
    )
    expected_retention = [
        (JANUARY, 0, 5, 2, 40.0, 298),
        (JANUARY, 3, 5, 1, 20.0, 377),
        (JANUARY, 4, 5, 1, 20.0, 436),
    ]
    assert_rows_equal(REPORTS["signup_cohort_retention"](stored), expected_retention)


def test_revenue_is_attributed_to_state_as_of_visit(spark):
    appointments = with_appointment_ids(
        *[
            {"scheduled_at": ts}
            for ts in ("2024-05-01", "2024-06-09 23:59:59", "2024-06-10")
        ]
    )
    tables = make_clinic_tables(
        spark, patients=[{}, {"state": "TX", "load": 10}], appointments=appointments
    )
    expected = [
        ("CA", MAY, 1, 100, 1),
        ("CA", JUNE, 1, 100, 1),
        ("TX", JUNE, 1, 100, 0),
    ]
    assert_rows_equal(REPORTS["revenue_by_state_at_visit"](tables), expected)


def test_patient_health_summary(stored):
    assert_rows_equal(
        REPORTS["patient_health_summary"](stored),
        [
            (
                "P1",
                "30-44",
                1,
                datetime(2024, 1, 10, 10),
                2,
                2,
                datetime(2024, 2, 3, 8),
                "",
            ),
            (
                "P2",
                "30-44",
                1,
                datetime(2024, 1, 31, 23, 59, 59),
                1,
                1,
                datetime(2024, 1, 11, 8),
                "Sugar",
            ),
            (
                "P3",
                "45-59",
                2,
                datetime(2024, 5, 5, 10),
                1,
                1,
                datetime(2024, 2, 1, 8),
                "Vitamin",
            ),
            ("P4", "18-29", 0, None, 0, 0, None, ""),
            ("P5", "60+", 0, None, 0, 0, None, ""),
        ],
    )


def test_change_feed_ignores_formatting_only_changes(spark):
    versions = [
        {},
        {"status": "COMPLETED", "load": 2},
        {"status": "no show", "price_usd": "80", "load": 3},
    ]
    df = REPORTS["appointment_change_feed"](
        make_clinic_tables(
            spark, appointments=[*versions, {"price_usd": "80", "load": 4}]
        )
    )
    assert_rows_equal(
        df,
        [
            ("A1", load_time(3), "price_usd,status", "completed", "no_show", -100),
            ("A1", load_time(4), "status", "no_show", "completed", 80),
        ],
    )


def test_ledger_records_reason_for_each_removed_row(spark, warehouse):
    orphan_row = {"patient_id": "P9", "load": 2}
    tables = make_clinic_tables(
        spark,
        patients=[
            {},
            {"patient_id": " P1", "load": 2},
            {"patient_id": None},
            {"patient_id": None},
        ],
        appointments=[{}, orphan_row, orphan_row, {"appointment_id": "A2"}],
        lab_results=[{}, {}, {"result_id": "L2 ", "result_value": "<0.5"}],
    )
    assert_rows_equal(
        write_ledger(tables, warehouse),
        [
            ("patients", "P1", load_time(1), "superseded"),
            ("patients", None, load_time(1), "duplicate"),
            ("appointments", "A1", load_time(1), "superseded"),
            ("appointments", "A1", load_time(2), "duplicate"),
            ("appointments", "A1", load_time(2), "orphan"),
            ("lab_results", "L2", load_time(1), "not_numeric"),
        ],
    )


def test_header_drift(spark):
    file_lines = [
        ("same.csv", " A ,b,C"),
        ("same.csv", "1,2,3"),
        ("same.csv", ""),
        ("odd.csv", "c,z,,a,y,z"),
    ]
    rows = [
        (line_id, name, load_time(line_id + 1), text)
        for line_id, (name, text) in enumerate(file_lines)
    ]
    inbox_df = create_local_df(
        spark,
        rows,
        "line_id long, file_name string, received_at timestamp, line_text string",
    )
    expected = [
        ("same.csv", load_time(1), 2, "", "", False),
        ("odd.csv", load_time(4), 0, "b", "y,z", True),
    ]
    assert_rows_equal(detect_header_drift(inbox_df, ["a", "b", "c"]), expected)


def test_load_lateness(spark):
    # Loaded 1 day before the appointment, and 3, 4 and 20 days after it.
    appointments = [
        {"scheduled_at": "2024-06-02 23:00:00", "load": day} for day in (1, 5, 6, 22)
    ]
    lateness_df = REPORTS["load_lateness"](
        make_clinic_tables(
            spark, appointments=[*appointments, {"scheduled_at": "soon"}]
        )
    )
    assert_rows_equal(lateness_df, [("appointments", JUNE, 4, 2, 3, 20, 20)])


def test_volume_anomalies_use_four_week_same_weekday_baseline(spark):
    daily_counts = [4] * 28 + [8, 9, 0, 1, 2]
    rows = [
        (datetime.fromtimestamp(day * 86_400, UTC),)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    tables = make_clinic_tables(spark)
    tables[t.PATIENTS] = create_local_df(spark, rows, "_ingested_at timestamp")
    actual = [
        row[2:] for row in sorted(to_tuples(REPORTS["load_volume_anomalies"](tables)))
    ]
    expected_with_baseline = [
        (8, 4.0, "ok"),
        (9, 4.0, "spike"),
        (0, 4.0, "missing"),
        (1, 4.0, "drop"),
        (2, 4.0, "ok"),
    ]
    assert actual == [(4, None, "no_baseline")] * 28 + expected_with_baseline


def test_lab_range_coverage(spark):
    results = [
        {},
        {"result_value": "9"},
        {"unit": "mg"},
        {"test_name": "Iron"},
        {"test_name": "Salt"},
    ]
    tables = make_clinic_tables(
        spark,
        lab_results=results,
        lab_reference_ranges=[{}, {"test_name": "Salt", "normal_low": None}],
    )
    tables[t.LAB_RANGES] = tables[t.LAB_RANGES].withColumn("unit", F.lit(" % "))
    assert_rows_equal(
        REPORTS["lab_range_coverage"](tables),
        [
            ("Sugar", "%", "%", "full", 2, 1),
            ("Sugar", "mg", "%", "unit_mismatch", 1, 0),
            ("Iron", "%", None, "no_range", 1, 0),
            ("Salt", "%", "%", "one_sided", 1, 0),
        ],
    )


def test_reconciliation_detects_tampered_gold_table(stored):
    tampered_tables = dict(stored) | {
        t.MONTHLY_APPOINTMENTS: stored[t.MONTHLY_APPOINTMENTS].filter(
            F.col("month") != JANUARY
        )
    }
    assert_rows_equal(
        REPORTS["layer_reconciliation"](tampered_tables),
        [
            ("appointments", "dim_patients", 6, 6, 0),
            ("completed", "dim_patients", 4, 4, 0),
            ("revenue_usd", "dim_patients", 436, 436, 0),
            ("appointments", "agg_monthly_appointments", 6, 3, -3),
            ("completed", "agg_monthly_appointments", 4, 2, -2),
            ("revenue_usd", "agg_monthly_appointments", 436, 138, -298),
            ("results", "agg_lab_results_by_test", 5, 5, 0),
            ("abnormal", "agg_lab_results_by_test", 2, 2, 0),
        ],
    )


def test_number_parse_audit(spark):
    raw_values = [
        ("0.5", "-1.005"),
        ("1e2", "20"),
        ("0.4", "99999999.995"),
        ("30 min", "$5"),
        (None, "1,5"),
    ]
    tables = make_clinic_tables(
        spark,
        appointments=[
            {"duration_minutes": minutes, "price_usd": price}
            for minutes, price in raw_values
        ],
        lab_results=[
            {"result_value": value} for value in ("NaN", "-inf", " 2.5 ", "3d", None)
        ],
    )
    assert_rows_equal(
        REPORTS["number_parse_audit"](tables),
        [
            ("duration_minutes", 1, 1, 1, 2, 1.0, 100.0),
            ("price_usd", 0, 2, 1, 2, -1.01, 20.0),
            ("result_value", 1, 1, 0, 3, 2.5, 2.5),
        ],
    )


def test_category_mapping_audit(spark):
    tables = make_clinic_tables(
        spark,
        patients=[{"gender": " M", "state": "tx "}, {"gender": None, "state": "tx "}],
        appointments=[
            {"status": status} for status in ("No Show", "No Show", " completed")
        ],
    )
    assert_rows_equal(
        REPORTS["category_mapping_audit"](tables),
        [
            ("gender", " M", "male", 1),
            ("gender", None, "unknown", 1),
            ("state", "tx ", "TX", 2),
            ("status", "No Show", "no_show", 2),
            ("status", " completed", None, 1),
        ],
    )


def test_duplicate_candidates_require_same_birth_date_and_max_edit_distance_two(spark):
    names = ["Love", "LOVE", "Lóve", "Lovett", "Lovelace"]
    patients = [
        {"patient_id": f"P{n}", "last_name": name} for n, name in enumerate(names)
    ]
    tables = make_clinic_tables(
        spark, patients=[*patients, {"patient_id": "P9", "date_of_birth": "1990-01-02"}]
    )
    pairs = [
        ("P0", "P1", 0),
        ("P0", "P2", 1),
        ("P1", "P2", 1),
        ("P0", "P3", 2),
        ("P1", "P3", 2),
    ]
    assert_rows_equal(
        REPORTS["duplicate_patient_candidates"](tables),
        [(a, b, date(1990, 1, 1), n) for a, b, n in pairs],
    )


def test_shared_email_links_ten_patients_but_not_eleven(spark):
    def make_patients(prefix: str, count: int) -> list[dict]:
        email = f"{prefix}@example.test"
        return [
            {
                "patient_id": f"{prefix}{n:02}",
                "first_name": f"{prefix}{n}",
                "email": email,
            }
            for n in range(count)
        ]

    same_name_patient = {"patient_id": "Z", "first_name": "A9"}
    tables = make_clinic_tables(
        spark,
        patients=[*make_patients("A", 10), *make_patients("B", 11), same_name_patient],
    )
    clusters_df = REPORTS["patient_identity_clusters"](tables)
    expected_linked = [(f"A{n:02}", "A00", 11) for n in range(10)] + [("Z", "A00", 11)]
    assert_rows_equal(
        clusters_df, expected_linked + [(f"B{n:02}", f"B{n:02}", 1) for n in range(11)]
    )
