"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_clinic_tables
from tests.comparison import assert_matches_sql, to_tuples
from wardhouse.identity.matching import duplicate_patient_candidates
from wardhouse.models import history
from wardhouse.models import queries as models
from wardhouse.models import tables as t
from wardhouse.models.catalog import open_bronze
from wardhouse.operators.joins import lookup
from wardhouse.operators.ranking import top_n_per_group
from wardhouse.plain_sql import build_statement
from wardhouse.quality import queries as quality
from wardhouse.reports import engagement, labs, revenue, scheduling, standing
from wardhouse.reports import queries as reports
from wardhouse.session import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark):
    # AQE detects skew from compressed partition sizes, so add an incompressible column.
    df = (
        spark.range(3000, numPartitions=8)
        .select(F.least("id", F.lit(2000)), F.xxhash64("id"))
        .toDF("key", "noise")
    )
    with settings(spark, NO_BROADCAST_CONF | FORCE_SKEW_JOIN_CONF):
        totals_df = (
            lookup(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("count", "noise")
        )
        totals_df.collect()
        assert "skew=true" in get_executed_plan(totals_df)


def test_appointments_are_partially_deduplicated_before_shuffle(spark, awkward_folder):
    appointments_df = open_bronze(spark, awkward_folder)[t.STG_APPOINTMENTS].filter(
        "status = 'completed'"
    )
    assert re.search(
        r"hashpartitioning\(appointment_id.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(appointments_df),
    )


def test_top_n_scans_input_once_and_keeps_all_ties(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(3000).select("id", F.least("id", F.lit(2000)).alias("value"))
    top_df = top_n_per_group(
        df.mapInArrow(count_rows, df.schema), [], "value", 3, "rank"
    )
    assert sorted(to_tuples(top_df)) == [(i, 2000, 1) for i in range(2000, 3000)]
    assert rows_read.value == 3000


def test_skewed_patient_id_is_balanced_across_partitions(spark):
    appointments = [
        {"appointment_id": f"A{n}", "patient_id": f"P{min(n, 1000)}"}
        for n in range(2000)
    ]
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False}):
        tables = make_clinic_tables(
            spark,
            patients=[{"patient_id": f"P{n}"} for n in range(1001)],
            appointments=appointments,
        )
        partition_sizes = [
            count
            for _, count in to_tuples(
                tables[t.STG_APPOINTMENTS].groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2000 / 8 * 1.5


@pytest.mark.parametrize(
    "query",
    [
        models.appointment_change_feed,
        quality.check_relationship,
        quality.removed_rows_ledger,
        reports.lab_value_percentiles,
        reports.monthly_restatement,
        reports.revenue_by_state_at_visit,
        reports.signup_funnel,
    ],
    ids=lambda query: query.__name__,
)
def test_salted_joins_preserve_results(spark, awkward_folder, query):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            query(spark, awkward_folder),
            build_statement(query.__name__),
            awkward_folder,
        )


@pytest.mark.parametrize(
    "report",
    [
        standing.top_patients_by_state,
        scheduling.kpi_cube,
        scheduling.provider_double_bookings,
        engagement.rolling_active_patients,
        revenue.revenue_deciles,
        revenue.monthly_restatement,
        labs.latest_lab_before_visit,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_require_no_broadcast_cross_join_or_python_udf(
    spark, awkward_folder, report
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian|Python",
            get_executed_plan(report(open_bronze(spark, awkward_folder))),
        )


def test_patient_windows_are_also_partitioned_by_day(spark, awkward_folder):
    tables = open_bronze(spark, awkward_folder)
    history_df = history.patient_history(tables[t.PATIENTS])
    for df in (
        labs.lab_value_changes(tables),
        labs.abnormal_lab_follow_up(tables),
        history_df,
    ):
        assert re.search(
            r"Exchange hashpartitioning\(patient_id[^)]*_piece", get_executed_plan(df)
        )


def test_reports_prune_unused_tables_and_columns(spark, awkward_folder):
    tables = open_bronze(spark, awkward_folder)
    assert "first_name" not in get_executed_plan(standing.provider_no_show_rate(tables))
    assert "appointment_id" not in get_executed_plan(
        standing.abnormal_by_test_and_age(tables)
    )


def test_same_name_candidate_pairs_are_unique_and_balanced_across_partitions(spark):
    pairs_df = duplicate_patient_candidates(
        make_clinic_tables(
            spark, patients=[{"patient_id": f"{n:04}"} for n in range(3000)]
        )
    )
    partition_sizes = [
        count
        for _, count in to_tuples(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4
    pair_keys_df = pairs_df.filter("patient_id_a < patient_id_b").select(
        F.concat("patient_id_a", "patient_id_b").cast("int")
    )
    assert pair_keys_df.distinct().count() == sum(partition_sizes)
