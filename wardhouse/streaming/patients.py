"""Streaming job that maintains the latest record for each patient from raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.models.silver import clean_patients
from wardhouse.plans.merge import last_loaded_wins, overwrite_rows
from wardhouse.sources.warehouse import Draft, Table, Warehouse
from wardhouse.streaming.sink import publish_state_updates

LATEST_PATIENTS = Table("silver", "latest_patients")


def maintain_latest_patients(
    patients: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each patient's latest record in silver, with the number of raw rows received in `rows_seen`.

    The latest records are kept in Spark's state store, so a batch never reads the stored table and writes only the
    patients it contains.
    """
    cleaned = clean_patients(patients)
    value_columns = cleaned.drop("patient_id").columns
    latest = last_loaded_wins(value_columns).alias("latest")
    state = cleaned.groupBy("patient_id").agg(latest, F.count("*").alias("rows_seen"))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = batch_df.select(
            "patient_id", *[f"latest.{name}" for name in value_columns], "rows_seen"
        )
        overwrite_rows(draft, LATEST_PATIENTS, ["patient_id"], updates)

    return publish_state_updates(state, warehouse, LATEST_PATIENTS.name, process_batch)
