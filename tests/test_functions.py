"""Edge-case tests for column functions. All inputs are synthetic."""

import math
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from tests.builders import evaluate
from tests.comparison import assert_rows_equal
from wardhouse.functions import dates, numbers, parsing, text
from wardhouse.functions.aggregates import money_sum, rate_pct, rounded_mean
from wardhouse.models import terms
from wardhouse.operators.frames import create_local_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_maps(func, expected: dict, types=("string",)) -> None:
        assert (
            dict(zip(expected, evaluate(spark, func, expected, types), strict=True))
            == expected
        )

    return assert_maps


def test_space_separators_match_unicode_zs_category():
    assert set(text.SPACE_SEPARATORS) == {
        c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Zs"
    }


def test_trim_spaces_strips_unicode_spaces_but_not_tabs(check):
    check(
        text.trim_spaces,
        {" a b ": "a b", "\xa0 a\N{EM SPACE}": "a", "\ta ": "\ta", " é ": "é"},
    )
    check(text.trim_spaces, {"\xa0": "", None: None})


def test_capitalize_name_uppercases_only_first_letter(check):
    check(
        text.capitalize_name,
        {" mary ANN": "Mary ann", "éLISE": "Élise", "x": "X", " ": "", None: None},
    )


def test_codes_and_emails_are_normalized(check):
    check(text.normalize_code, {" ca ": "CA", " ": "", None: None})
    check(
        text.normalize_email,
        {" A@Example.COM": "a@example.com", "\xa0": None, None: None},
    )


def test_standardization_trims_gender_but_not_status(check):
    check(
        terms.standardize_gender,
        {" M ": "male", "FEMALE": "female", "x": "unknown", None: "unknown"},
    )
    check(
        terms.standardize_status,
        {"No Show": "no_show", "CANCELED": "cancelled", " completed": None, None: None},
    )


def test_birth_dates_are_parsed_day_first(check):
    valid = dict.fromkeys(
        ["1980-03-04", "04/03/1980", "1980/3/4", "\t4/3/1980 "], date(1980, 3, 4)
    )
    invalid = [
        "04/03/80",
        "31/02/1980",
        "03/14/1980",
        "19800304",
        "0000-01-01",
        "1980-03/04",
        "",
        None,
    ]
    check(
        partial(parsing.parse_date, layouts=terms.BIRTH_DATE_FORMATS),
        valid | dict.fromkeys(invalid),
    )


def test_parse_timestamp_ignores_time_zone_offset(check):
    equivalent = [
        "2025-03-09 02:30:00",
        "2025/3/9T2:30",
        " 2025-03-09T02:30:00Z\n",
        "2025-03-09 02:30:00-05:30",
    ]
    invalid = [
        "2025",
        "2025-03",
        "09/03/2025",
        "2025-03-09 24:00:00",
        "2025-02-30",
        "2025-03-09 02",
        "10:00",
        "now",
    ]
    others = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 0:0:0.1234569": datetime(2025, 3, 9, microsecond=123456),
    }
    check(
        parsing.parse_timestamp,
        dict.fromkeys(equivalent, datetime(2025, 3, 9, 2, 30)) | others,
    )
    check(
        parsing.parse_timestamp,
        dict.fromkeys(
            [*invalid, "2025-03-09 02:30:00 UTC", "\xa02025-03-09", "", None]
        ),
    )


def test_parse_positive_int_rounds_and_rejects_non_positive_values(check):
    valid = {"15.5": 16, " +30.0": 30, "1e2": 100, "0.5": 1, "2147483647.4": 2147483647}
    invalid = dict.fromkeys(["0", "0.49", "-10", "2147483647.5", "30 min", "١٢", None])
    check(parsing.parse_positive_int, valid | invalid)


def test_parse_money_rounds_to_cents_and_allows_negatives(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.50",
        "7.": "7.00",
        "1e-99999999": "0.00",
        "0e50": "0.00",
    }
    invalid = dict.fromkeys(
        ["99999999.995", "1e99999999", "$5", "1,250.00", "nan", "", None]
    )
    check(
        parsing.parse_money,
        {raw_value: Decimal(amount) for raw_value, amount in valid.items()} | invalid,
    )


def test_parse_double_accepts_infinity_and_nan_but_rejects_suffixes(spark, check):
    valid = {
        " 4.7\t": 4.7,
        "1.7E2": 170.0,
        "-Infinity": -math.inf,
        "+INF": math.inf,
        "1e999": math.inf,
    }
    check(
        parsing.parse_double,
        valid
        | dict.fromkeys(["5d", "5f", "0x1p3", "1_0", "4,7", "<0.5", "N/A", ".", None]),
    )
    assert all(
        map(
            math.isnan,
            evaluate(
                spark, parsing.parse_double, ["NaN", "-nan", " +NAN "], ["string"]
            ),
        )
    )


def test_flag_range_treats_bounds_as_normal_and_nan_as_high(check):
    flags = {
        (3.9, 4, 6): "low",
        (4, 4, 6): "normal",
        (6, 4, 6): "normal",
        (9, 4, None): "normal",
    }
    check(numbers.flag_range, flags | {(math.nan, 4, 6): "high"}, ["double"] * 3)


def test_age_uses_birth_year_only_and_null_age_falls_in_oldest_group(check):
    check(
        partial(dates.age_in_years, as_of=date(2030, 1, 1)),
        {date(2000, 12, 31): 30, None: None},
        ["date"],
    )
    check(
        terms.age_group,
        {-1: "18-29", 29: "18-29", 30: "30-44", 59: "45-59", 60: "60+", None: "60+"},
        ["long"],
    )


def test_week_and_month_truncate_to_first_day(check):
    late_sunday = datetime(2025, 8, 31, 23, 59, 59)
    check(
        dates.week_of, {late_sunday: date(2025, 8, 25), None: None}, ["timestamp_ntz"]
    )
    check(
        dates.month_of, {late_sunday: date(2025, 8, 1), None: None}, ["timestamp_ntz"]
    )


def test_utc_clock_preserves_utc_times_across_dst_overlap(check):
    times = [datetime(2025, 11, 2, hour, 30) for hour in (5, 6)]
    check(
        dates.utc_clock,
        {time.replace(tzinfo=UTC): time for time in times},
        ["timestamp"],
    )


@pytest.mark.parametrize(
    ("half_even", "rule"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_percent_rounding_matches_decimal_arithmetic(check, half_even, rule):
    cent = Decimal("0.01")
    pairs = [
        (part * cent, total * cent)
        for part in range(-300, 300)
        for total in (3, 16, 400, 2000, -80)
    ]
    expected = {
        (part, total): float((100 * part / total).quantize(Decimal("0.1"), rule))
        for part, total in pairs
    }
    check(
        partial(numbers.percent, half_even=half_even),
        expected | {(cent, 0 * cent): None},
        ["decimal(38,2)"] * 2,
    )


def test_magnitude_band_is_monotonic(spark):
    values = [
        -1e308,
        -2.0,
        -1.999,
        -1e-300,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        0.5,
        1.0,
        1.001,
        1e308,
    ]
    bands = evaluate(spark, numbers.magnitude_band, values, ["double"])
    assert bands == sorted(bands)
    assert len(set(bands)) == len(set(values))


def test_rounded_mean_rounds_near_ties_away_from_zero(spark):
    groups = {
        "up": [1.0, 1.01],
        "down": [-1.0, -1.01],
        "nan": [math.inf, -math.inf],
        "infinite": [1.0, math.inf],
    }
    df = create_local_df(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "name string, v double",
    )
    expected = [
        ("up", 1.01),
        ("down", -1.01),
        ("nan", math.nan),
        ("infinite", math.inf),
    ]
    assert_rows_equal(df.groupBy("name").agg(rounded_mean("v", 2)), expected)


def test_rate_treats_null_as_false_and_empty_money_sum_is_zero(spark):
    df = create_local_df(
        spark, [(True, None), (None, 5), (False, 7)], "hit boolean, paid decimal(10,2)"
    )
    assert_rows_equal(
        df.agg(rate_pct(df.hit), money_sum("paid", where=df.hit)),
        [(33.3, Decimal("0.00"))],
    )
