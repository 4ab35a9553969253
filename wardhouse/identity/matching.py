"""Deterministic, rule-based matching of patient records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.functions.text import empty_to_null
from wardhouse.models import tables as t
from wardhouse.operators.frames import union_all
from wardhouse.operators.graph import connected_components, link_by_shared_values
from wardhouse.operators.joins import Salt, flag_has_parent
from wardhouse.operators.pairs import expand_pairs
from wardhouse.operators.similarity import similar_texts
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

# An email shared by more patients than this is treated as a front desk placeholder, not a personal address.
MAX_PATIENTS_PER_EMAIL = 10


def get_identity_records(tables: Tables) -> DataFrame:
    """Return patients with a non-null ID, replacing empty names with null.

    Adds a lowercase `full_name`, which is null unless both names are present.
    """
    return (
        tables[t.STG_PATIENTS]
        .filter(F.isnotnull("patient_id"))
        .withColumns(
            {
                col_name: empty_to_null(col_name)
                for col_name in ("first_name", "last_name")
            }
        )
        .withColumn(
            "full_name", F.lower(F.concat("first_name", F.lit(" "), "last_name"))
        )
    )


def nullify_placeholder_emails(records: DataFrame) -> DataFrame:
    """Replace emails shared by more than `MAX_PATIENTS_PER_EMAIL` records with null."""
    placeholders = (
        records.groupBy("email").count().filter(F.col("count") > MAX_PATIENTS_PER_EMAIL)
    )
    flagged = flag_has_parent(
        records, materialize(placeholders), "email", "placeholder", Salt("patient_id")
    )
    return flagged.withColumn(
        "email", F.when(~F.col("placeholder"), F.col("email"))
    ).drop("placeholder")


def with_person_id(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `person_id` and `person_size`: the lowest ID and the size of each record's connected component."""
    components = connected_components(edges).withColumnRenamed("node", "patient_id")
    return records.join(components, "patient_id", "left").select(
        *records.columns,
        F.coalesce("component", "patient_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("person_size"),
    )


def expand_to_patient_pairs(
    name_pairs: DataFrame, patients: DataFrame, birth_col: str, member: Column
) -> DataFrame:
    """Expand full name pairs `text_a`, `text_b` to pairs of patients with those names and the same `birth_col`.

    The output columns `a` and `b` hold each patient's `member` value.
    """

    def build_group_key(name_col: str) -> Column:
        return F.struct(birth_col, F.col(name_col).alias("name"))

    group_pairs = name_pairs.withColumns(
        {"group_a": build_group_key("text_a"), "group_b": build_group_key("text_b")}
    )
    return expand_pairs(
        group_pairs,
        patients.select(
            build_group_key("full_name").alias("group"), member.alias("member")
        ),
    )


def duplicate_patient_candidates(tables: Tables, max_edits: int = 2) -> DataFrame:
    """Find patient pairs with the same birth date and full names within an edit distance of `max_edits`.

    Distinct names are matched first, then expanded to patient pairs. The expansion is tiled, so the pairs for a name
    shared by thousands of patients are distributed across all tasks.
    """
    key_cols = ["date_of_birth", "full_name"]
    patients = materialize(
        get_identity_records(tables)
        .filter(all_not_null(*key_cols))
        .select("patient_id", *key_cols)
    )
    exact_matches = (
        patients.groupBy(*key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(
            "date_of_birth",
            F.col("full_name").alias("text_a"),
            F.col("full_name").alias("text_b"),
        )
        .withColumn("edits", F.lit(0))
    )
    name_pairs = union_all(
        [
            exact_matches,
            similar_texts(patients, ["date_of_birth"], "full_name", max_edits),
        ]
    )
    return expand_to_patient_pairs(
        name_pairs, patients, "date_of_birth", F.col("patient_id")
    ).select(
        F.least("a", "b").alias("patient_id_a"),
        F.greatest("a", "b").alias("patient_id_b"),
        "date_of_birth",
        "edits",
    )


def patient_identity_clusters(tables: Tables) -> DataFrame:
    """Cluster patient IDs that are transitively linked by a shared email, or by a shared name and birth date."""
    demographic_cols = ["first_name", "last_name", "date_of_birth"]
    records = materialize(
        get_identity_records(tables).select("patient_id", "email", *demographic_cols)
    )
    email_edges = link_by_shared_values(
        nullify_placeholder_emails(records), "patient_id", ["email"]
    )
    demographic_edges = link_by_shared_values(records, "patient_id", demographic_cols)
    return with_person_id(
        records.select("patient_id"), union_all([email_edges, demographic_edges])
    )
