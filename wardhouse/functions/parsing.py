r"""Parsers from strings to dates, timestamps and numbers. Invalid input becomes null and never fails a job.

Spark's casts are too permissive (they accept `2024` as a timestamp, and `5d` and `0x1p3` as numbers), so every
parser validates the format with a regex before casting. In the patterns, `\s` and `\d` match only ASCII
whitespace and ASCII digits.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column, first_match
from wardhouse.functions.text import empty_to_null

_YEAR = r"(?!0000)\d{4}"
_DATE_FIELDS = {"Y": rf"(?<Y>{_YEAR})", "M": r"(?<M>\d\d?)", "D": r"(?<D>\d\d?)"}

_END = r"\s*\z"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_SECONDS = rf":\d\d?(?:\.\d+)?(?={_ZONE}?{_END})"
_TIME_OF_DAY = rf"[ T]\d\d?:\d\d?(?:{_SECONDS}|(?={_END}))"
_TIMESTAMP_WITHOUT_ZONE = (
    rf"\A\s*({_YEAR}(?:-\d\d?-|/\d\d?/)\d\d?(?:{_TIME_OF_DAY}|(?={_END})))"
)
_STANDARD_TIMESTAMP = r"\A[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"{_DIGITS}(?:[eE][+-]?\d++)?"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_NAN = r"[+-]?(?i:nan)"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\s*(?:{pattern}){_END}"


def parse_date(text: ColumnOrName, layouts: Sequence[str]) -> Column:
    """Parse a date using the first matching format in `layouts`, such as `D/M/Y`.

    The year has four digits; month and day have one or two.
    """
    text = as_column(text)
    patterns = [
        _full_match_pattern(
            "".join(_DATE_FIELDS.get(char, re.escape(char)) for char in fmt)
        )
        for fmt in layouts
    ]
    iso = first_match(
        (text.rlike(pattern), F.regexp_replace(text, pattern, "${Y}-${M}-${D}"))
        for pattern in patterns
    )
    return iso.try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a `timestamp_ntz` from `Y-M-D` or `Y/M/D`, optionally followed by a space or `T` and a time of day.

    A `Z` or UTC offset after the seconds is ignored, so no time zone conversion is applied.
    """
    text = as_column(text)
    normalized = F.replace(
        empty_to_null(F.regexp_extract(text, _TIMESTAMP_WITHOUT_ZONE, 1)),
        F.lit("/"),
        F.lit("-"),
    )
    return (
        F.when(text.rlike(_STANDARD_TIMESTAMP), text)
        .otherwise(normalized)
        .try_cast("timestamp_ntz")
    )


def is_number(text: ColumnOrName) -> Column:
    """Check whether the string is numeric: digits with an optional sign, decimal point and exponent."""
    return as_column(text).rlike(_full_match_pattern(_NUMBER))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double. Also accepts `NaN`, `inf` and `infinity`, case-insensitive and optionally signed."""
    text = as_column(text)
    parsed = F.when(
        text.rlike(_full_match_pattern(f"{_NUMBER}|{_INFINITY}")),
        text.try_cast("double"),
    )
    return parsed.when(text.rlike(_full_match_pattern(_NAN)), float("nan"))


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on overflow."""
    text = as_column(text)
    # Short-circuit underflow: the decimal cast would spend minutes rescaling a value like 1e-99999999 to zero.
    scientific_text = F.when(text.try_cast("double") == 0, "0").otherwise(text)
    numeric_text = F.when(text.rlike(_full_match_pattern(_DIGITS)), text).when(
        is_number(text), scientific_text
    )
    return numeric_text.try_cast(f"decimal({precision},{scale})")


def parse_money(text: ColumnOrName) -> Column:
    """Parse a monetary amount under 100 million, rounded to cents. Negative amounts are allowed."""
    return parse_decimal(text, 10, 2)


def parse_positive_int(text: ColumnOrName) -> Column:
    """Parse a number and round it to an `int`. Return null if the result overflows or is not positive."""
    zero = F.lit(0)
    return F.nullif(F.greatest(parse_decimal(text, 10, 0).try_cast("int"), zero), zero)
