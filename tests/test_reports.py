"""Edge-case tests for reports, using small inputs with hand-calculated results."""

from datetime import date

from tests.builders import make_clinic_tables, load_time
from tests.comparison import assert_rows_equal, to_tuples
from wardhouse.models import history
from wardhouse.models import tables as t
from wardhouse.quality import audits, monitoring
from wardhouse.reports import engagement, labs, revenue, standing


def make_appointments(*rows: dict) -> list[dict]:
    """Return appointment rows with sequential IDs."""
    return [{"appointment_id": f"A{i}"} | row for i, row in enumerate(rows, start=1)]


def test_null_month_sorts_last_and_loses_tiebreak(spark):
    prices = {"2024-03-01": "10.25", "2024-01-01": "8", None: "10.25"}
    appointments = make_appointments(
        *[{"scheduled_at": ts, "price_usd": price} for ts, price in prices.items()]
    )
    tables = make_clinic_tables(spark, patients=[{}], appointments=appointments)
    assert to_tuples(standing.headlines(tables)) == [(28, "March 2024", 0.0)]
    growth_df = standing.revenue_growth(tables).select("month", "growth_pct")
    assert to_tuples(growth_df) == [
        (date(2024, 1, 1), None),
        (date(2024, 3, 1), 28.1),
        (None, 0.0),
    ]


def test_headlines_and_audits_handle_empty_tables(spark):
    tables = make_clinic_tables(spark)
    assert to_tuples(standing.headlines(tables)) == [(0, None, None)]
    assert {row[1:] for row in to_tuples(audits.cleaning_audit(tables))} == {
        (0, 0, 0, None)
    }
    assert {row[1:] for row in to_tuples(audits.time_parse_audit(tables))} == {
        (0, 0, 0, None, None)
    }
    assert [row[2:] for row in to_tuples(monitoring.column_profile(tables))] == [
        (0, 0, 0, 0, 0, None, None, None)
    ] * 22


def test_thirty_day_window_is_exactly_720_hours(spark):
    timestamps = ["2025-03-01 12:00:00", "2025-03-31 12:00:00", "2025-04-30 12:00:01"]
    tables = make_clinic_tables(
        spark,
        patients=[{}],
        appointments=make_appointments(*[{"scheduled_at": ts} for ts in timestamps]),
        lab_results=[{"collected_at": ts, "result_value": "9"} for ts in timestamps],
        lab_reference_ranges=[{}],
    )
    assert_rows_equal(
        engagement.care_episodes(tables).select("episode_no", "visits"),
        [(1, 2), (2, 1)],
    )
    follow_ups_df = labs.abnormal_lab_follow_up(tables).select(
        "next_appointment_id", "followed_up"
    )
    assert_rows_equal(follow_ups_df, [("A2", True), ("A3", False), (None, False)])


def test_patient_history_versions_reverted_values_and_skips_unchanged_rows(spark):
    patients = [
        {"state": state, "load": day}
        for day, state in enumerate(["CA", " ca", "TX", "CA"], start=1)
    ]
    history_df = history.patient_history(
        make_clinic_tables(spark, patients=patients)[t.PATIENTS]
    )
    expected = [
        (1, "CA", load_time(3), False),
        (2, "TX", load_time(4), False),
        (3, "CA", None, True),
    ]
    assert_rows_equal(
        history_df.select("version_no", "state", "valid_to", "is_current"), expected
    )


def test_correction_loaded_exactly_at_close_cutoff_restates_month(spark):
    may_appointment = {"scheduled_at": "2024-05-20"}
    versions = [
        may_appointment | {"load": 5},
        may_appointment | {"load": 6, "price_usd": "70"},
    ]
    restated_df = revenue.monthly_restatement(
        make_clinic_tables(spark, patients=[{}], appointments=versions)
    )
    assert to_tuples(restated_df) == [(date(2024, 5, 1), 1, 1, 100, 70, -30)]
