"""Clinic business definitions: categories, predicates and metrics shared across tables."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import money_sum, rate_pct
from wardhouse.functions.columns import ColumnOrName
from wardhouse.functions.numbers import bucketize
from wardhouse.functions.text import map_category, trim_spaces

# Default as-of date for age and recency calculations.
REPORTING_DATE = date(2026, 1, 1)

# Canonical labels mapped to their lowercase spellings in the source systems.
GENDER_SPELLINGS = {"male": ("m", "male"), "female": ("f", "female")}
STATUS_SPELLINGS = {
    "completed": ("completed",),
    "cancelled": ("cancelled", "canceled"),
    "no_show": ("no_show", "no show"),
}
UNKNOWN_GENDER = "unknown"

# Birth date formats used by the source systems.
BIRTH_DATE_FORMATS = ("Y-M-D", "D/M/Y", "Y/M/D")

# Reporting age groups and the boundaries between them.
AGE_GROUPS = ("18-29", "30-44", "45-59", "60+")
AGE_EDGES = (30, 45, 60)

GENDERS = (*GENDER_SPELLINGS, UNKNOWN_GENDER)
STATUSES = tuple(STATUS_SPELLINGS)
RESULT_FLAGS = ("low", "normal", "high")


def standardize_gender(gender: ColumnOrName) -> Column:
    """Map to `male` or `female`, ignoring case and padding. Other values, including null, become `unknown`."""
    return map_category(F.lower(trim_spaces(gender)), GENDER_SPELLINGS, UNKNOWN_GENDER)


def standardize_status(status: ColumnOrName) -> Column:
    """Map to a canonical status, ignoring case. Unrecognized or padded values become null and fail validation."""
    return map_category(F.lower(status), STATUS_SPELLINGS)


def age_group(age: ColumnOrName) -> Column:
    """Return the age group. Minors fall into the youngest group and null ages into the oldest."""
    return bucketize(age, AGE_EDGES, AGE_GROUPS)


def is_completed() -> Column:
    """Return whether an appointment was completed."""
    return F.col("status") == "completed"


def is_cancelled() -> Column:
    """Return whether an appointment was cancelled."""
    return F.col("status") == "cancelled"


def is_no_show() -> Column:
    """Return whether an appointment was a no-show."""
    return F.col("status") == "no_show"


def is_dated_visit() -> Column:
    """Return whether an appointment was completed and has a non-null `scheduled_at`."""
    return is_completed() & F.isnotnull("scheduled_at")


def is_abnormal() -> Column:
    """Return whether a lab result is flagged low or high."""
    return F.col("result_flag") != "normal"


def revenue() -> Column:
    """Aggregate revenue from completed appointments, net of refunds."""
    return money_sum("price_usd", where=is_completed())


def no_show_rate() -> Column:
    """Aggregate `no_show_rate_pct`: no-shows as a percentage of all appointments, regardless of status."""
    return rate_pct(is_no_show()).alias("no_show_rate_pct")


def abnormal_rate() -> Column:
    """Aggregate `abnormal_rate_pct`: the percentage of lab results flagged low or high."""
    return rate_pct(is_abnormal()).alias("abnormal_rate_pct")
