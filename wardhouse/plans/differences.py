"""Summarize a job's changes by comparing warehouse snapshots from before and after it ran."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import MONEY_TOTAL_TYPE
from wardhouse.functions.columns import quote_name
from wardhouse.models import tables as t
from wardhouse.models import terms
from wardhouse.operators.frames import union_all
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.warehouse import Snapshot, Table


def _revenue_of_row(table: Table) -> Column | None:
    return {
        t.STG_APPOINTMENTS: F.when(terms.is_completed(), F.col("price_usd")),
        t.DIM_PATIENTS: F.col("lifetime_revenue_usd"),
        t.MONTHLY_APPOINTMENTS: F.col("revenue_usd"),
    }.get(table)


def _diff_snapshots(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Count the added and removed copies of each distinct row. Shared data is skipped, as it would cancel out."""
    signed_df = union_all(
        snapshot.read_unshared(table, other).withColumn("_sign", F.lit(sign))
        for snapshot, other, sign in ((after, before, 1), (before, after, -1))
        if table in snapshot
    )
    net_change, zero = F.sum("_sign"), F.lit(0)
    deltas = signed_df.groupBy(
        *map(quote_name, signed_df.drop(INGESTED_AT, "_sign").columns)
    ).agg(net_change.alias("_gain"))
    return deltas.select(
        F.greatest("_gain", zero).alias("rows_added"),
        F.greatest(-F.col("_gain"), zero).alias("rows_removed"),
    )


def compare_tables(
    before: Snapshot, after: Snapshot, delete_only_tables: Collection[Table] = ()
) -> DataFrame:
    """Return before, after, added and removed row counts, plus revenue, for each bronze, silver and gold table.

    Rows are compared on all columns except the ingestion timestamp, and duplicates count. An updated row is both added
    and removed. For `delete_only_tables`, row counts are sufficient, so the row-level diff is skipped.
    """

    def compare_table(table: Table) -> DataFrame:
        revenue = _revenue_of_row(table)
        revenue_usd = (
            (F.lit(None) if revenue is None else revenue)
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_usd")
        )
        metric_dfs = [
            after[table].select(
                F.lit(0).alias("rows_before"), F.lit(1).alias("rows_after"), revenue_usd
            )
        ]
        if table in before:
            metric_dfs.append(before[table].select(F.lit(1).alias("rows_before")))
        agg_exprs = {
            name: F.zeroifnull(F.sum(name))
            for name in ("rows_before", "rows_after", "rows_added", "rows_removed")
        }
        if table in delete_only_tables:
            agg_exprs |= {
                "rows_added": F.lit(0).cast("long"),
                "rows_removed": agg_exprs["rows_before"] - agg_exprs["rows_after"],
            }
        else:
            metric_dfs.append(_diff_snapshots(before, after, table))
        total_revenue = (
            F.lit(None) if revenue is None else F.zeroifnull(F.sum("revenue_usd"))
        )
        return union_all(metric_dfs).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
            total_revenue.cast(MONEY_TOTAL_TYPE).alias("revenue_usd"),
        )

    return union_all(compare_table(table) for table in after if table.layer != "audit")
