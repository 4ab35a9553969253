"""Streaming source for raw landing files, and exactly-once micro-batch sinks for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardhouse.plans.merge import incoming_wins, upsert
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.warehouse import Draft, Table, Warehouse


def read_landing(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files arriving in `folder` and its subfolders as a stream."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Draft, DataFrame], object],
) -> DataStreamWriter:
    """Write each micro-batch to a draft with `process_batch`, and publish it atomically with the batch ID.

    Spark replays the last batch after a failure, and the stored ID shows whether it was already committed. The
    checkpoint is stored inside the warehouse so the two stay in sync.
    """
    progress_key = f"stream.{job}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().marks.get(progress_key, -1):
            # A replayed batch must still be executed so that upstream stateful operators advance their state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(), warehouse.change() as draft:
            process_batch(draft, batch_df)
            draft.marks[progress_key] = batch_id

    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{job}"
    ).foreachBatch(commit_batch)


def publish_state_updates(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Draft, DataFrame], object],
) -> DataStreamWriter:
    """Publish the rows added or updated by a stateful operator, using `publish_batches` in update mode.

    Each batch is materialized first, so the state is updated only once however often `process_batch` reads it. This
    also lets `process_batch` use adaptive query execution, which Spark disables in stateful queries.
    """

    def process_materialized_batch(draft: Draft, batch_df: DataFrame) -> None:
        process_batch(draft, materialize(batch_df, warehouse.spark))

    return publish_batches(
        stream, warehouse, job, process_materialized_batch
    ).outputMode("update")


def publish_aggregate(
    aggregate: DataFrame, warehouse: Warehouse, table: Table, keys: list[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each batch."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        upsert(draft, table, keys, batch_df, incoming_wins(batch_df.columns))

    return publish_state_updates(aggregate, warehouse, table.name, process_batch)
