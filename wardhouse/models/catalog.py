"""Model dependencies and a table catalog that builds models on demand."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models import gold, silver
from wardhouse.models import tables as t
from wardhouse.models.terms import REPORTING_DATE
from wardhouse.operators.frames import create_local_df, union_all
from wardhouse.session import run_for_each, run_concurrently
from wardhouse.sources.csv_files import INGESTED_AT, SOURCE_FILE
from wardhouse.sources.warehouse import Draft, Table, Tables, Warehouse


@dataclass(frozen=True)
class Model:
    """A transformation that builds a table from `inputs`. If `dated` is set, it also takes the as-of date.

    `bookkeeping` is the state table maintained by incremental loads. A full rebuild invalidates it.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[Table, ...]
    dated: bool = False
    bookkeeping: Table | None = None


MODELS = {
    t.STG_PATIENTS: Model(silver.stg_patients, (t.PATIENTS,)),
    t.STG_APPOINTMENTS: Model(
        silver.stg_appointments,
        (t.APPOINTMENTS, t.STG_PATIENTS),
        bookkeeping=t.HELD_APPOINTMENTS,
    ),
    t.STG_LAB_RESULTS: Model(
        silver.stg_lab_results,
        (t.LAB_RESULTS, t.LAB_RANGES),
        bookkeeping=t.PROCESSED_LAB_FILES,
    ),
    t.DIM_PATIENTS: Model(
        gold.dim_patients, (t.STG_PATIENTS, t.STG_APPOINTMENTS), dated=True
    ),
    t.MONTHLY_APPOINTMENTS: Model(
        gold.agg_monthly_appointments,
        (t.STG_APPOINTMENTS,),
        bookkeeping=t.MONTHLY_PATIENTS,
    ),
    t.MONTHLY_LAB_RESULTS: Model(gold.agg_lab_results_by_test, (t.STG_LAB_RESULTS,)),
}

# Models in the same step depend only on bronze tables and earlier steps, so they are built concurrently.
BUILD_STEPS = (
    (t.STG_PATIENTS, t.STG_LAB_RESULTS),
    (t.STG_APPOINTMENTS, t.MONTHLY_LAB_RESULTS),
    (t.DIM_PATIENTS, t.MONTHLY_APPOINTMENTS),
)

# Warehouse metadata key (in `marks`) for the year used to calculate the stored ages.
AGE_REFERENCE_YEAR = "ages_year"


class ClinicTables(dict[Table, DataFrame]):
    """Catalog of the clinic's tables. Bronze tables are loaded with `reader`, and missing models are built lazily."""

    def __init__(self, reader: Callable[[Table], DataFrame], as_of: date) -> None:
        super().__init__()
        self._read = reader
        self.as_of = as_of

    def __missing__(self, table: Table) -> DataFrame:
        if table == t.DIM_PATIENTS and t.STG_APPOINTMENTS not in self:
            # The join in dim_patients already drops orphan appointments, after aggregating them by patient.
            latest = silver.get_latest_appointments(self[t.APPOINTMENTS])
            self[table] = gold.dim_patients(self[t.STG_PATIENTS], latest, self.as_of)
        elif model := MODELS.get(table):
            inputs = [self[source] for source in model.inputs]
            self[table] = (
                model.build(*inputs, self.as_of)
                if model.dated
                else model.build(*inputs)
            )
        else:
            self[table] = self._read(table)
        return self[table]

    def write(self, draft: Draft, table: Table, stamp: str | None = None) -> None:
        """Write a model to a draft. Later lookups read the written table instead of recomputing it."""
        model = MODELS[table]
        self[table] = draft.replace(table, self[table], stamp)
        if model.dated:
            draft.marks[AGE_REFERENCE_YEAR] = self.as_of.year
        if model.bookkeeping:
            draft.drop(model.bookkeeping)

    def write_all(
        self, draft: Draft, models: Collection[Table] = MODELS.keys()
    ) -> None:
        """Write the given models in dependency order, without running data quality checks."""
        for step in BUILD_STEPS:
            run_for_each(
                draft.spark,
                partial(self.write, draft),
                [table for table in step if table in models],
            )


def open_bronze(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> ClinicTables:
    """Return a table catalog that reads each bronze table from `<folder>/<name>.parquet`."""
    return ClinicTables(
        lambda table: spark.read.parquet(f"{folder}/{table.name}.parquet"), as_of
    )


def conform_bronze(spark: SparkSession, tables: Tables) -> Tables:
    """Conform the four bronze tables to their expected schemas. Missing tables are empty; missing columns are null."""

    def conform_table(table: Table) -> DataFrame:
        columns = [f"{name} string" for name in (*t.SOURCE_COLUMNS[table], SOURCE_FILE)]
        empty_df = create_local_df(
            spark, [], ", ".join([*columns, f"{INGESTED_AT} timestamp"])
        )
        return union_all([empty_df, tables[table]]) if table in tables else empty_df

    return {table: conform_table(table) for table in t.SOURCE_COLUMNS}


def materialize_models(
    spark: SparkSession, clinic: ClinicTables, models: Collection[Table] = MODELS.keys()
) -> Warehouse:
    """Write the given models (all by default) to a temporary warehouse, without running data quality checks."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as draft:
        clinic.write_all(draft, models)
    return warehouse


def materialize_all_layers(spark: SparkSession, clinic: ClinicTables) -> Warehouse:
    """Write the four bronze tables and all models to a temporary warehouse."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as draft:
        copy_tasks = [
            partial(draft.replace, table, clinic[table]) for table in t.SOURCE_COLUMNS
        ]
        run_concurrently(spark, partial(clinic.write_all, draft), *copy_tasks)
    return warehouse
