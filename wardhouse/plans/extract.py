"""Export visits and lab results for external analysts, without names, exact dates or small demographic groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import month_of
from wardhouse.functions.hashing import hmac_sha256
from wardhouse.models import tables as t
from wardhouse.operators.frames import union_labelled
from wardhouse.operators.joins import Salt, lookup
from wardhouse.sources.exports import list_exported_files, replace_export
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

MIN_GROUP_SIZE = 5

_QUASI_IDENTIFIERS = ["gender", "age_group", "state"]
_ANY_STATE = "*"


def _events(tables: Tables) -> DataFrame:
    def build_event_columns(
        time_col: str, item_col: str, outcome_col: str
    ) -> list[Column | str]:
        return [
            "patient_id",
            month_of(time_col).alias("month"),
            F.col(item_col).alias("item"),
            F.col(outcome_col).alias("outcome"),
        ]

    visits = tables[t.STG_APPOINTMENTS].select(
        *build_event_columns("scheduled_at", "appointment_type", "status")
    )
    lab_results = tables[t.STG_LAB_RESULTS].select(
        *build_event_columns("collected_at", "test_name", "result_flag"), "result_value"
    )
    return union_labelled("kind", {"appointment": visits, "lab_result": lab_results})


def _generalize_states(patients: DataFrame, least_group: int) -> DataFrame:
    """Return groups that meet the minimum size, with their `released_state`. Small groups are pooled across states."""
    released_state = F.when(F.col("count") >= least_group, F.col("state")).otherwise(
        _ANY_STATE
    )
    pooled_count = F.sum("count").over(
        Window.partitionBy("gender", "age_group", "released_state")
    )
    groups = (
        patients.groupBy(*_QUASI_IDENTIFIERS)
        .count()
        .withColumn("released_state", released_state)
        .withColumn("count", pooled_count)
    )
    return groups.filter(F.col("count") >= least_group).drop("count")


def pseudonymize(
    tables: Tables, secret: str, least_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return one row per visit or lab result of a known patient, with a pseudonym derived only from ID and `secret`.

    Patients with events are grouped by gender, age group and state. The state is masked for groups smaller than
    `least_group`, and patients whose group is still too small after that are suppressed.
    """
    events = _events(tables)
    active_ids = events.select("patient_id").distinct()
    patients = materialize(
        tables[t.DIM_PATIENTS]
        .select("patient_id", *_QUASI_IDENTIFIERS)
        .join(active_ids, "patient_id")
    )
    groups = materialize(_generalize_states(patients, least_group))
    eligible_patients = lookup(
        patients,
        groups,
        _QUASI_IDENTIFIERS,
        "inner",
        match_nulls=True,
        salt=Salt("patient_id"),
    ).select(
        "patient_id",
        hmac_sha256(secret, "patient_id").alias("pseudonym"),
        "gender",
        "age_group",
        F.col("released_state").alias("state"),
    )
    joined_df = lookup(
        events, materialize(eligible_patients), ["patient_id"], "inner", salt=Salt()
    )
    return joined_df.select(
        *eligible_patients.columns[1:],
        "kind",
        "month",
        "item",
        "outcome",
        "result_value"
    )


def release_extract(
    tables: Tables, output_dir: str, secret: str, least_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Overwrite the Parquet extract with the output of `pseudonymize`, and return the written data."""
    extract = pseudonymize(tables, secret, least_group)
    spark = extract.sparkSession
    # Sort the output, since the source row order would leak the ordering of the IDs.
    replace_export(spark, output_dir, extract.orderBy(*extract.columns).write.parquet)
    return spark.read.parquet(*list_exported_files(spark, output_dir))
