"""Shared operator helpers for materializing results, mapping rows in Python and avoiding column name collisions."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.operators.joins import lookup
from wardhouse.session import settings
from wardhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_BATCH_SIZE = 256


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def map_rows(
    rows: DataFrame,
    input_columns: Sequence[str],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to `input_columns` row by row, replacing them with the columns declared in `output_ddl`.

    Other columns stay in Arrow, and inputs are converted to Python objects in small batches.
    """
    passthrough_schema = rows.drop(*input_columns).schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_names = passthrough_schema.names
    output_fields = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                results = zip(
                    *map(func, *[chunk[name].to_pylist() for name in input_columns]),
                    strict=True
                )
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(results, output_fields, strict=True)
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_names).columns, *columns],
                    passthrough_names + output_fields.names,
                )

    return rows.mapInArrow(
        map_batches, StructType([*passthrough_schema, *output_schema])
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the id and text hash to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.hash(text_column).alias("text_hash")
    )


def join_without_broadcast(
    texts_df: DataFrame, annotations_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Sort-merge join texts to their annotations. Annotations grow with the corpus, so they are never broadcast."""
    return lookup(
        texts_df, annotations_df.hint("merge"), [join_key], how, match_nulls=True
    )


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct so their names cannot collide with the added `temp_columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns from the `row` struct and append `results`, replacing columns of the same name."""
    originals = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            originals
            | {name.lower(): column.alias(name) for name, column in results.items()}
        ).values()
    )
