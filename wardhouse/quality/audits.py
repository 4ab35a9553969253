"""Audit how cleaning transforms raw values, and reconcile totals across layers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions import parsing
from wardhouse.functions.aggregates import MONEY_TOTAL_TYPE
from wardhouse.functions.numbers import is_finite, percent
from wardhouse.functions.text import normalize_code, trim_spaces
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.models.silver import clean_ranges
from wardhouse.operators.frames import count_rows, union_all, union_labelled
from wardhouse.operators.joins import lookup
from wardhouse.sources.warehouse import Table, Tables

Cleaner = Callable[[str], Column]

_SILVER_OF = {
    t.PATIENTS: t.STG_PATIENTS,
    t.APPOINTMENTS: t.STG_APPOINTMENTS,
    t.LAB_RESULTS: t.STG_LAB_RESULTS,
}


def cleaning_audit(tables: Tables) -> DataFrame:
    """Count the rows removed from each source between bronze and silver."""
    bronze_counts = count_rows(
        "table_name", {raw.name: tables[raw] for raw in _SILVER_OF}
    )
    silver_counts = count_rows(
        "table_name", {raw.name: tables[clean] for raw, clean in _SILVER_OF.items()}
    )
    return (
        bronze_counts.withColumnRenamed("row_count", "bronze_rows")
        .join(silver_counts.withColumnRenamed("row_count", "silver_rows"), "table_name")
        .withColumn("removed", F.col("bronze_rows") - F.col("silver_rows"))
        .withColumn("removed_pct", percent("removed", "bronze_rows", half_even=True))
    )


def time_parse_audit(tables: Tables) -> DataFrame:
    """Count missing, parsed and unparseable raw dates and timestamps, and report the range of the parsed values."""

    def parse_birth_timestamp(column: str) -> Column:
        return parsing.parse_date(column, terms.BIRTH_DATE_FORMATS).cast(
            "timestamp_ntz"
        )

    def audit_column(
        table: Table, column: str, parse: Cleaner = parsing.parse_timestamp
    ) -> DataFrame:
        parsed_df = tables[table].select(column, parse(column).alias("time"))
        return parsed_df.agg(
            F.lit(column).alias("column_name"),
            F.count_if(F.isnull(column)).alias("missing"),
            F.count("time").alias("parsed"),
            (F.count(column) - F.count("time")).alias("unreadable"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )

    return union_all(
        [
            audit_column(t.PATIENTS, "date_of_birth", parse_birth_timestamp),
            audit_column(t.PATIENTS, "signup_at"),
            audit_column(t.APPOINTMENTS, "scheduled_at"),
            audit_column(t.LAB_RESULTS, "collected_at"),
        ]
    )


def number_parse_audit(tables: Tables) -> DataFrame:
    """Count the raw durations, prices and lab values that are missing, unparseable, out of range or valid."""

    def audit_column(table: Table, column: str, parse: Cleaner) -> DataFrame:
        parsed_df = tables[table].select(
            column, parse(column).cast("double").alias("number")
        )
        finite_value = F.when(is_finite("number"), F.col("number"))
        return parsed_df.agg(
            F.lit(column).alias("column_name"),
            F.count_if(F.isnull(column)).alias("missing"),
            F.count_if(F.isnull("number") & ~parsing.is_number(column)).alias(
                "unreadable"
            ),
            F.count_if(F.isnull("number") & parsing.is_number(column)).alias(
                "out_of_range"
            ),
            F.count("number").alias("usable"),
            F.min(finite_value).alias("smallest"),
            F.max(finite_value).alias("largest"),
        )

    return union_all(
        [
            audit_column(
                t.APPOINTMENTS, "duration_minutes", parsing.parse_positive_int
            ),
            audit_column(t.APPOINTMENTS, "price_usd", parsing.parse_money),
            audit_column(t.LAB_RESULTS, "result_value", parsing.parse_double),
        ]
    )


def category_mapping_audit(tables: Tables) -> DataFrame:
    """List each raw gender, state and status value with its standardized value, to help detect new variants."""

    def audit_column(table: Table, column: str, clean: Cleaner) -> DataFrame:
        value_counts = (
            tables[table]
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count("*").alias("occurrences"))
        )
        return value_counts.select(
            F.lit(column).alias("column_name"),
            "raw_value",
            clean("raw_value").alias("clean_value"),
            "occurrences",
        )

    return union_all(
        [
            audit_column(t.PATIENTS, "gender", terms.standardize_gender),
            audit_column(t.PATIENTS, "state", normalize_code),
            audit_column(t.APPOINTMENTS, "status", terms.standardize_status),
        ]
    )


def lab_range_coverage(tables: Tables) -> DataFrame:
    """Report, for each test and unit, whether its flags are based on a two-sided normal range in the same unit."""
    by_test = tables[t.STG_LAB_RESULTS].groupBy("test_name", "unit")
    counts = by_test.agg(
        F.count("*").alias("results"),
        F.count_if(terms.is_abnormal()).alias("abnormal_results"),
    )
    ranges = clean_ranges(tables[t.LAB_RANGES], trim_spaces("unit").alias("range_unit"))
    coverage = (
        F.when(F.isnull("normal_low") & F.isnull("normal_high"), "no_range")
        .when(
            F.coalesce(F.col("unit") != F.col("range_unit"), F.lit(True)),
            "unit_mismatch",
        )
        .when(F.isnull("normal_low") | F.isnull("normal_high"), "one_sided")
        .otherwise("full")
    )
    return lookup(counts, ranges, ["test_name"]).select(
        "test_name",
        "unit",
        "range_unit",
        coverage.alias("coverage"),
        "results",
        "abnormal_results",
    )


def _aggregate_measures(rows: DataFrame, name: str, **measures: Column) -> DataFrame:
    totals = [
        F.zeroifnull(total).cast(MONEY_TOTAL_TYPE).alias(measure)
        for measure, total in measures.items()
    ]
    return rows.agg(*totals).unpivot([], list(measures), "measure", name)


def layer_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile silver counts and revenue against each gold table. All differences are zero in a correct build."""
    appointment_totals = _aggregate_measures(
        tables[t.STG_APPOINTMENTS],
        "silver_total",
        appointments=F.count("*"),
        completed=F.count_if(terms.is_completed()),
        revenue_usd=terms.revenue(),
    )
    lab_totals = _aggregate_measures(
        tables[t.STG_LAB_RESULTS],
        "silver_total",
        results=F.count("*"),
        abnormal=F.count_if(terms.is_abnormal()),
    )
    gold_measures = {
        t.DIM_PATIENTS: {
            "appointments": F.sum("total_appointments"),
            "completed": F.sum("completed_appointments"),
            "revenue_usd": F.sum("lifetime_revenue_usd"),
        },
        t.MONTHLY_APPOINTMENTS: {
            "appointments": F.sum("total_appointments"),
            "completed": F.sum("completed"),
            "revenue_usd": F.sum("revenue_usd"),
        },
        t.MONTHLY_LAB_RESULTS: {
            "results": F.sum("total_results"),
            "abnormal": F.sum("low_results") + F.sum("high_results"),
        },
    }
    gold = {
        table.name: _aggregate_measures(tables[table], "gold_total", **sums)
        for table, sums in gold_measures.items()
    }
    difference = (F.col("gold_total") - F.col("silver_total")).cast(MONEY_TOTAL_TYPE)
    return (
        union_labelled("gold_table", gold)
        .join(union_all([appointment_totals, lab_totals]), "measure")
        .select(
            "measure",
            "gold_table",
            "silver_total",
            "gold_total",
            difference.alias("difference"),
        )
    )
