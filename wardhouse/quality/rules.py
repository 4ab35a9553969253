"""Declarative data quality rules, the clinic's rule set, and rule evaluation.

Each rule defines which rows to count and which value to group them by. Each table is scanned once for all its rules,
one aggregation counts the rows by rule and value, and the rule then converts each row count to a failure count. No
join is needed, and hot keys are partially aggregated before the shuffle.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.columns import first_match
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.operators.frames import create_local_df, union_all
from wardhouse.sources.warehouse import Table, Tables

log = logging.getLogger(__name__)


class Evidence(NamedTuple):
    """The rows of a table that match a condition, counted per value of `column` or in total if it is None.

    If `excuses` is set, any value found in these rows is excluded from the rule's failures.
    """

    table: Table
    condition: Column
    column: str | None = None
    excuses: bool = False


class Rule(ABC):
    """Base class for data quality rules."""

    name: str

    @property
    @abstractmethod
    def guarded(self) -> tuple[Table, ...]:
        """The tables that are marked as failed when this rule fails."""

    @abstractmethod
    def evidence(self) -> list[Evidence]:
        """Return the row selections needed to evaluate this rule."""

    def failures(self, row_count: Column) -> Column:
        """Return the failure count for a value, given its number of matching rows."""
        return row_count


@dataclass(frozen=True)
class ColumnRule(Rule):
    """A rule on one column, named `<table>.<column>.<check>`."""

    check: ClassVar[str]
    table: Table
    column: str

    @property
    def name(self) -> str:
        return f"{self.table.name}.{self.column}.{self.check}"

    @property
    def guarded(self) -> tuple[Table, ...]:
        return (self.table,)


class Unique(ColumnRule):
    """Non-null values must be unique. Each duplicated value counts as one failure."""

    check = "unique"

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.table, F.isnotnull(self.column), self.column)]

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("long")


class NotNull(ColumnRule):
    """Values must not be null."""

    check = "not_null"

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.table, F.isnull(self.column))]


class NonNegative(ColumnRule):
    """Values must not be negative."""

    check = "non_negative"

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.table, F.col(self.column) < 0)]


@dataclass(frozen=True)
class AcceptedValues(ColumnRule):
    """Non-null values must be in the accepted list. Each distinct invalid value counts as one failure."""

    check = "accepted_values"
    values: tuple[str, ...]

    def evidence(self) -> list[Evidence]:
        return [
            Evidence(self.table, ~F.col(self.column).isin(*self.values), self.column)
        ]

    def failures(self, row_count: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(ColumnRule):
    """Referential integrity: non-null values must exist in the parent table's column."""

    check = "relationships"
    parent: Table
    parent_column: str

    def evidence(self) -> list[Evidence]:
        parent_keys = Evidence(
            self.parent,
            F.isnotnull(self.parent_column),
            self.parent_column,
            excuses=True,
        )
        return [
            Evidence(self.table, F.isnotnull(self.column), self.column),
            parent_keys,
        ]


@dataclass(frozen=True)
class Between(Rule):
    """Values in each `(table, column name)` pair must be between `low` and `high`, inclusive."""

    name: str
    columns: tuple[tuple[Table, str], ...]
    low: float
    high: float

    @property
    def guarded(self) -> tuple[Table, ...]:
        return tuple(table for table, _ in self.columns)

    def evidence(self) -> list[Evidence]:
        return [
            Evidence(table, ~F.col(column).between(self.low, self.high))
            for table, column in self.columns
        ]


RATES_ARE_PERCENTAGES = Between(
    "rates_between_0_and_100",
    (
        (t.MONTHLY_APPOINTMENTS, "no_show_rate_pct"),
        (t.MONTHLY_LAB_RESULTS, "abnormal_rate_pct"),
    ),
    low=0,
    high=100,
)

CLINIC_RULES: tuple[Rule, ...] = (
    Unique(t.STG_PATIENTS, "patient_id"),
    NotNull(t.STG_PATIENTS, "patient_id"),
    NotNull(t.STG_PATIENTS, "date_of_birth"),
    AcceptedValues(t.STG_PATIENTS, "gender", terms.GENDERS),
    Unique(t.STG_APPOINTMENTS, "appointment_id"),
    NotNull(t.STG_APPOINTMENTS, "appointment_id"),
    NotNull(t.STG_APPOINTMENTS, "patient_id"),
    NotNull(t.STG_APPOINTMENTS, "status"),
    AcceptedValues(t.STG_APPOINTMENTS, "status", terms.STATUSES),
    Relationship(t.STG_APPOINTMENTS, "patient_id", t.STG_PATIENTS, "patient_id"),
    Unique(t.STG_LAB_RESULTS, "result_id"),
    NotNull(t.STG_LAB_RESULTS, "result_id"),
    NotNull(t.STG_LAB_RESULTS, "result_value"),
    AcceptedValues(t.STG_LAB_RESULTS, "result_flag", terms.RESULT_FLAGS),
    Unique(t.DIM_PATIENTS, "patient_id"),
    NotNull(t.DIM_PATIENTS, "patient_id"),
    AcceptedValues(t.DIM_PATIENTS, "age_group", terms.AGE_GROUPS),
    Unique(t.MONTHLY_APPOINTMENTS, "month"),
    NotNull(t.MONTHLY_APPOINTMENTS, "month"),
    NonNegative(t.MONTHLY_APPOINTMENTS, "revenue_usd"),
    RATES_ARE_PERCENTAGES,
)


def rule_status(failure_count: int | None) -> str:
    """Return `pass` or `fail` for a failure count, or `skipped` if the rule was not evaluated."""
    if failure_count is None:
        return "skipped"
    return "fail" if failure_count else "pass"


@dataclass(frozen=True)
class QualityReport:
    """Failure counts for the evaluated rules."""

    failures: Mapping[Rule, int]

    @property
    def broken(self) -> list[Rule]:
        """The rules with at least one failure."""
        return [rule for rule, count in self.failures.items() if count]

    @property
    def passed(self) -> bool:
        """Whether all evaluated rules passed."""
        return not self.broken

    def log_verdict(self) -> None:
        """Log the overall result, at error level if any rule failed."""
        if self.passed:
            log.info("Data quality passed all %d rules", len(self.failures))
        else:
            log.error(
                "Data quality failed: %s", ", ".join(rule.name for rule in self.broken)
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per rule."""
        rows = [
            (rule.name, count, rule_status(count))
            for rule, count in self.failures.items()
        ]
        return create_local_df(
            spark, rows, "rule_name string, failures long, status string"
        )


def count_failures(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Count `failures` per `rule` index, scanning each table once. Rules with no rows to count are omitted."""
    exprs_by_table: dict[Table, list[Column]] = {}
    for i, rule in enumerate(rules):
        for table, condition, column, is_exemption in rule.evidence():
            value = (
                (F.col(column) if column else F.lit(None)).cast("string").alias("value")
            )
            entry = F.struct(
                F.lit(i).alias("rule"), value, F.lit(is_exemption).alias("excuses")
            )
            exprs_by_table.setdefault(table, []).append(F.when(condition, entry))
    exploded = union_all(
        tables[table].select(F.inline(F.array(*exprs)))
        for table, exprs in exprs_by_table.items()
    )
    by_value = exploded.filter(F.isnotnull("rule")).groupBy("rule", "value")
    value_counts = by_value.agg(
        F.count("*").alias("rows"), F.bool_or("excuses").alias("excused")
    ).filter("NOT excused")
    failure_count = first_match(
        (F.col("rule") == i, rule.failures(F.col("rows")))
        for i, rule in enumerate(rules)
    )
    return value_counts.groupBy("rule").agg(F.sum(failure_count).alias("failures"))


def evaluate_rules(
    tables: Tables, rules: Sequence[Rule] = CLINIC_RULES
) -> QualityReport:
    """Evaluate all rules in a single query and report their failure counts."""
    failure_counts = dict(count_failures(tables, rules).collect()) if rules else {}
    return QualityReport(
        {rule: failure_counts.get(i, 0) for i, rule in enumerate(rules)}
    )
