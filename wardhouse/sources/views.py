"""Expose warehouse tables as Spark SQL views."""

from collections.abc import Sequence

from wardhouse.functions.columns import quote_name
from wardhouse.sources.files import escape_glob
from wardhouse.sources.warehouse import PATCH_NUMBER, Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register a view such as `silver.stg_patients` in the session catalog for each table in the current snapshot."""
    spark = warehouse.spark
    snapshot = warehouse.snapshot()

    def build_union_sql(folders: Sequence[str], columns: Sequence[str] = ()) -> str:
        def build_select_sql(folder: str) -> str:
            path = escape_glob(f"{warehouse.location}/{folder}")
            existing_columns = (
                {name.lower() for name in spark.read.parquet(path).columns}
                if columns
                else set()
            )
            select_exprs = [
                ("" if name.lower() in existing_columns else "NULL AS ")
                + quote_name(name)
                for name in columns
            ]
            return f"SELECT {', '.join(select_exprs) or '*'} FROM parquet.{quote_name(path)}"

        return " UNION ALL ".join(map(build_select_sql, folders))

    for table in snapshot:
        if folders := snapshot.folders(table):
            # Schema evolution: appends may have added columns that older directories lack.
            query = build_union_sql(
                folders, snapshot[table].columns if len(folders) > 1 else ()
            )
        else:
            query = f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{snapshot[table].schema.toDDL()}>>))"
        if patches := snapshot.patches(table):
            keys = list(map(quote_name, patches.keys))
            query = f"""
                WITH latest AS (
                    SELECT {", ".join(keys)}, max_by(after, {PATCH_NUMBER}) AS after
                    FROM ({build_union_sql(patches.folders)}) GROUP BY ALL
                )
                SELECT * FROM ({query}) base ANTI JOIN latest ON {" AND ".join(f"base.{k} <=> latest.{k}" for k in keys)}
                UNION ALL SELECT after.* FROM latest WHERE after IS NOT NULL"""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.layer}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {table.layer}.{quote_name(table.name)} AS {query}"
        )
