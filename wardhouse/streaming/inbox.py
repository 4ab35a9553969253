"""Streaming ingestion of booking desk files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.plans.ingest import append_inbox_lines
from wardhouse.sources.lines import number_lines, scan_lines
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming.sink import publish_batches


def ingest_inbox_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append a stream of numbered lines to bronze or quarantine. All lines of a file must arrive in the same batch."""
    return publish_batches(lines, warehouse, "inbox_lines", append_inbox_lines)


def ingest_inbox_files(landing_folder: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append the lines of each CSV file moved into `landing_folder` to bronze or quarantine."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        append_inbox_lines(draft, number_lines(batch_df))

    return publish_batches(
        scan_lines(warehouse.spark.readStream, landing_folder),
        warehouse,
        "inbox_files",
        process_batch,
    )
