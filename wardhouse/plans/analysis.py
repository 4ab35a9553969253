"""Export the two sets of post-build reports as CSV. Neither modifies the warehouse."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.frames import count_rows, create_local_df
from wardhouse.plans.build import table_row_counts
from wardhouse.quality.audits import cleaning_audit
from wardhouse.reports import standing
from wardhouse.session import run_for_each
from wardhouse.sources.exports import export_csv, read_export
from wardhouse.sources.warehouse import Tables, Warehouse

Report = Callable[[Tables], DataFrame]

BUSINESS_QUESTIONS: dict[str, Report] = {
    "provider_no_show_rate": standing.provider_no_show_rate,
    "revenue_growth": standing.revenue_growth,
    "top_patients_by_state": standing.top_patients_by_state,
    "abnormal_by_test_and_age": standing.abnormal_by_test_and_age,
}

STANDING_ANALYSIS: dict[str, Report] = {
    "cleaning_audit": cleaning_audit,
    "monthly_trend": standing.monthly_trend,
    "monthly_preview": standing.monthly_preview,
    "provider_no_show_rate": standing.provider_no_show_rate,
    "age_group_summary": standing.age_group_summary,
    "abnormal_by_test": standing.abnormal_by_test,
}


def _export_reports(
    spark: SparkSession, tables: Tables, reports: Mapping[str, Report], output_dir: str
) -> None:
    run_for_each(
        spark,
        lambda name: export_csv(reports[name](tables), f"{output_dir}/{name}"),
        reports,
    )


def answer_business_questions(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export the four business question reports to `output_dir` and return the row count of each export."""
    spark = warehouse.spark
    _export_reports(spark, warehouse.snapshot(), BUSINESS_QUESTIONS, output_dir)
    exports = {
        name: read_export(spark, f"{output_dir}/{name}") for name in BUSINESS_QUESTIONS
    }
    counts = dict(count_rows("report_name", exports).collect())
    rows = [
        (question_no, name, counts[name])
        for question_no, name in enumerate(BUSINESS_QUESTIONS, start=1)
    ]
    return create_local_df(
        spark, rows, "question_no int, report_name string, row_count long"
    )


def run_analysis(spark: SparkSession, tables: Tables, output_dir: str) -> DataFrame:
    """Export table row counts and the recurring analysis reports to `output_dir`, and return the headline metrics."""
    _export_reports(
        spark,
        tables,
        {"tables": partial(table_row_counts, spark), **STANDING_ANALYSIS},
        output_dir,
    )
    return standing.headlines(tables)
