"""Merge incoming rows into a stored table by key.

A merge is described by a change set: one row per key, with the full `before` and `after` rows as structs. `before` is
null for an insert and `after` is null for a delete. Downstream steps use the change set to refresh only affected data.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import month_of
from wardhouse.operators.dedup import latest_row
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Table

_IS_INCOMING = "_is_incoming"


def last_loaded_wins(columns: Iterable[str]) -> Column:
    """Return a merge rule that keeps the latest ingested row, so late or replayed batches cannot overwrite it."""
    return latest_row(list(columns), INGESTED_AT)


def incoming_wins(columns: Iterable[str]) -> Column:
    """Return a merge rule that prefers the incoming row. Intended for recomputed rows, which are unique per key."""
    return F.max_by(F.struct(*columns), _IS_INCOMING)


def is_change() -> Column:
    """Return whether `after` differs from `before` in any column."""
    return ~F.equal_null("before", "after")


def filter_changes(resolved_df: DataFrame, condition: Column) -> DataFrame:
    """Return the change set for resolved rows, deleting or skipping rows that do not satisfy `condition`."""
    return resolved_df.withColumn("after", F.when(condition, F.col("after"))).filter(
        is_change()
    )


def change_kind() -> Column:
    """Classify a change row as `inserted`, `deleted` or `updated`."""
    kind = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .otherwise("updated")
    )
    return kind.alias("change_kind")


def _as_inserts(rows: DataFrame, keys: Sequence[str], row_struct: Column) -> DataFrame:
    return rows.select(
        *keys,
        F.when(F.lit(False), row_struct).alias("before"),
        row_struct.alias("after"),
    )


def resolve(
    draft: Draft,
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    rule: Column,
) -> DataFrame:
    """For each incoming key, return the stored row as `before` and the result of `rule` over all versions as `after`.

    `rule` is an aggregate expression that returns a struct of the non-key columns. Key matching is null-safe.
    """
    after = F.struct(
        *[
            name if name in keys else F.col("after")[name].alias(name)
            for name in incoming_df.columns
        ]
    )
    source_df = incoming_df.withColumn(_IS_INCOMING, F.lit(True))
    if table not in draft:
        return _as_inserts(
            source_df.groupBy(*keys).agg(rule.alias("after")), keys, after
        )

    # Materialize the keys so Spark knows their size and can join a small batch without shuffling the table.
    matched_df = draft.read_keys(
        table, materialize(incoming_df.select(*keys).distinct())
    )
    versions = union_all(
        [matched_df.withColumn("before", F.struct(*incoming_df.columns)), source_df]
    )
    resolved_df = versions.groupBy(*keys).agg(
        F.first("before", ignorenulls=True).alias("before"), rule.alias("after")
    )
    return resolved_df.withColumn("after", after)


def collect_months(rows: DataFrame, time_column: str) -> list[date | None]:
    """Collect the distinct calendar months of `time_column`. The result stays small regardless of the row count."""
    return [
        month for (month,) in rows.select(month_of(time_column)).distinct().collect()
    ]


def collect_changed_months(changes: DataFrame, time_column: str) -> list[date | None]:
    """Collect the months affected by a change set, from both the `before` and `after` rows."""
    versions = changes.select(
        F.explode(F.array("before", "after")).alias("version")
    ).filter(F.isnotnull("version"))
    return collect_months(versions, f"version.{time_column}")


def create(draft: Draft, table: Table, rows: DataFrame) -> None:
    """Create a table. If it has a month column, partition it by month for later merges."""
    if table.month_column:
        draft.replace_months(table, [], rows)
    else:
        draft.replace(table, rows)


def initial_load(
    draft: Draft, table: Table, keys: Sequence[str], rows: DataFrame
) -> DataFrame:
    """Create a table and return its rows as inserts. These are read from the table to avoid a second write."""
    create(draft, table, rows)
    return _as_inserts(draft[table], keys, F.struct(*rows.columns))


def apply_changes(
    draft: Draft, table: Table, keys: Sequence[str], changes: DataFrame
) -> None:
    """Apply a change set to a table, creating the table if it does not exist.

    Normally only the changes are written. Month-partitioned tables are small, so affected partitions are rewritten.
    """
    upserts_df = changes.filter(F.isnotnull("after")).select("after.*")
    if table not in draft:
        create(draft, table, upserts_df)
    elif table.month_column is None:
        draft.patch(table, keys, changes, is_new=F.isnull("before"))
    elif months := collect_changed_months(changes, table.month_column):
        unchanged = lookup(
            draft.read_months(table, months),
            changes.select(*keys),
            keys,
            "left_anti",
            match_nulls=True,
        )
        draft.replace_months(table, months, unchanged.unionByName(upserts_df))


def overwrite_rows(
    draft: Draft, table: Table, keys: Sequence[str], rows: DataFrame
) -> None:
    """Upsert rows unconditionally, without reading the stored values. `rows` must be unique per key."""
    if table in draft:
        draft.patch(table, keys, rows.select(*keys, F.struct("*").alias("after")))
    else:
        draft.replace(table, rows)


def upsert(
    draft: Draft,
    table: Table,
    keys: Sequence[str],
    incoming_df: DataFrame,
    rule: Column,
) -> DataFrame:
    """Merge rows into a table using `rule` and return the resulting change set."""
    resolved_df = resolve(draft, table, incoming_df, keys, rule)
    if table in draft:
        changes = materialize(resolved_df.filter(is_change()))
        apply_changes(draft, table, keys, changes)
        return changes
    return initial_load(draft, table, keys, resolved_df.select("after.*"))
