"""Helpers to create, union, clean and sort DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.functions.text import trim_spaces


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a job summary. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with each one's key in `dfs`."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the `row_count` of each DataFrame, including empty ones, in a single query."""
    counts = {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()}
    return union_labelled(label_col, counts)


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the values in `columns`."""
    return df.withColumns({column: trim_spaces(column) for column in columns})


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in `columns` with zero, preserving each column's type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            column: F.coalesce(column, F.lit(0).cast(dtypes[column]))
            for column in columns
        }
    )


def sort_report(
    df: DataFrame, *columns: str, descending: Sequence[str] = ()
) -> DataFrame:
    """Sort by `columns` with nulls last, ascending unless a column is listed in `descending`."""
    return df.orderBy(
        *[
            F.desc_nulls_last(c) if c in descending else F.asc_nulls_last(c)
            for c in columns
        ]
    )


def preview(df: DataFrame, *order_by: str, size: int = 5) -> DataFrame:
    """Return the first `size` rows in the given order."""
    return sort_report(df, *order_by).limit(size)
