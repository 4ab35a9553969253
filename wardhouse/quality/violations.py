"""Queries that return the rows and values violating data quality rules, for troubleshooting.

Some checks also run on tables upstream of the corresponding rule to help find the root cause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import MONEY_TOTAL_TYPE
from wardhouse.functions.columns import all_not_null
from wardhouse.functions.dates import month_of
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.models.silver import clean_appointments
from wardhouse.operators.frames import trim_columns, union_all, union_labelled
from wardhouse.operators.joins import Salt
from wardhouse.quality import checks
from wardhouse.quality.rules import (
    CLINIC_RULES,
    RATES_ARE_PERCENTAGES,
    AcceptedValues,
    NotNull,
)
from wardhouse.sources.warehouse import Table, Tables


def _row_key(table: Table) -> Column:
    return F.col(t.ROW_KEYS[table]).cast("string").alias("row_key")


def repeated_keys(tables: Tables) -> DataFrame:
    """Find duplicate IDs in raw patients, raw appointments and silver lab results, without normalizing them."""
    duplicates = {
        table.name: checks.check_unique(tables[table], t.ROW_KEYS[table]).toDF(
            "key_value", "occurrences"
        )
        for table in (t.PATIENTS, t.APPOINTMENTS, t.STG_LAB_RESULTS)
    }
    return union_labelled("table_name", duplicates)


def missing_values(tables: Tables) -> DataFrame:
    """Return the rule name and row key of every not-null violation. Each table is scanned once."""
    rules = [rule for rule in CLINIC_RULES if isinstance(rule, NotNull)]

    def find_violations(table: Table) -> DataFrame:
        table_rules = [rule for rule in rules if rule.table == table]
        failed_rules = F.array_compact(
            F.array(*[F.when(F.isnull(rule.column), rule.name) for rule in table_rules])
        )
        invalid_rows = tables[table].filter(
            ~all_not_null(*[rule.column for rule in table_rules])
        )
        return invalid_rows.select(
            F.explode(failed_rules).alias("rule_name"), _row_key(table)
        )

    return union_all(map(find_violations, dict.fromkeys(rule.table for rule in rules)))


def unaccepted_values(tables: Tables) -> DataFrame:
    """Find accepted-values violations in the models and in the raw gender and status columns."""
    rules = [
        AcceptedValues(t.PATIENTS, "gender", terms.GENDERS),
        AcceptedValues(t.APPOINTMENTS, "status", terms.STATUSES),
        *[rule for rule in CLINIC_RULES if isinstance(rule, AcceptedValues)],
    ]
    return union_all(
        checks.check_accepted_values(
            tables[rule.table], rule.column, rule.values
        ).select(
            F.lit(rule.table.name).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).alias("bad_value"),
            "occurrences",
        )
        for rule in rules
    )


def unknown_patients(tables: Tables) -> DataFrame:
    """Find raw appointments, silver appointments and silver lab results that reference a nonexistent patient."""

    def select_keys(table: Table) -> DataFrame:
        df = (
            clean_appointments(tables[table])
            if table == t.APPOINTMENTS
            else tables[table]
        )
        return df.select(_row_key(table), "patient_id")

    child_dfs = {
        table.name: select_keys(table)
        for table in (t.APPOINTMENTS, t.STG_APPOINTMENTS, t.STG_LAB_RESULTS)
    }
    raw_ids = union_all(
        tables[table].select("patient_id") for table in (t.APPOINTMENTS, t.LAB_RESULTS)
    )
    salt = Salt("row_key", keys_like=trim_columns(raw_ids, ["patient_id"]))
    child_keys = union_labelled("table_name", child_dfs)
    return checks.check_relationship(
        child_keys, "patient_id", tables[t.STG_PATIENTS], "patient_id", salt
    )


def negative_amounts(tables: Tables) -> DataFrame:
    """Find negative monthly revenue, along with negative patient totals and prices that could explain it."""
    amount_cols = {
        t.MONTHLY_APPOINTMENTS: "revenue_usd",
        t.DIM_PATIENTS: "lifetime_revenue_usd",
        t.STG_APPOINTMENTS: "price_usd",
    }

    def find_violations(table: Table, column: str) -> DataFrame:
        amount = F.col(column).cast(MONEY_TOTAL_TYPE).alias("amount_usd")
        return checks.check_non_negative(tables[table], column).select(
            _row_key(table), amount
        )

    return union_labelled(
        "table_name",
        {table.name: find_violations(table, c) for table, c in amount_cols.items()},
    )


def impossible_percentages(tables: Tables) -> DataFrame:
    """Find gold rates and percentage lab values outside the range 0 to 100."""
    rule = RATES_ARE_PERCENTAGES
    rates = {
        table.name: tables[table].select("month", F.col(column).alias("rate"))
        for table, column in rule.columns
    }
    rates[t.STG_LAB_RESULTS.name] = (
        tables[t.STG_LAB_RESULTS]
        .filter(F.col("unit") == "%")
        .select(
            month_of("collected_at").alias("month"), F.col("result_value").alias("rate")
        )
    )
    return checks.check_between(
        union_labelled("table_name", rates), "rate", rule.low, rule.high
    )
