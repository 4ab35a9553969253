"""Versioned Parquet tables in bronze, silver and gold layers, with atomic multi-table commits.

Overwriting Parquet in place loses the old table if the job fails. Instead, every write goes to a new folder and
becomes visible only once a numbered JSON manifest references that folder:

    <location>/silver/stg_patients/<write id>/...
    <location>/_versions/0000000007.json

A job opens a `Draft`, writes any number of tables to it and publishes them atomically. Readers never see partial
writes, and a failed job needs no recovery. Only one application at a time may publish to a warehouse.

Merges are merge-on-read: only changed rows are written, as a patch, and readers apply the latest patch for each key.
"""

import json
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.functions.dates import month_of
from wardhouse.operators.frames import create_local_df, union_all
from wardhouse.operators.joins import fits_broadcast, lookup
from wardhouse.sources.files import Folder, UniqueFolder, escape_glob
from wardhouse.sources.scratch import materialize, scratch_folder

LAYERS = ("bronze", "silver", "gold", "audit")
PATCH_NUMBER = "patch_number"

_MOST_PATCH_FOLDERS = 16
_APPENDS_PER_FOLD = 32
_BULK_INSERT_RATIO = 0.25
_OLDEST_VERSION = "oldest_version"
_VERSIONS_DIR = "_versions"
_MONTH_PARTITION_COLUMN = "stored_month"
_NULL_MONTH_LABEL = "none"


@dataclass(frozen=True)
class Table:
    """A table identifier. Tables with a `month_column` can be read and overwritten by month."""

    layer: str
    name: str
    month_column: str | None = field(default=None, compare=False)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @classmethod
    def parse(cls, qualified_name: str) -> "Table":
        """Parse a qualified table name of the form `layer.name`."""
        layer, _, name = qualified_name.partition(".")
        if layer not in LAYERS or not name:
            raise ValueError(
                f"{qualified_name} is not a table name like silver.stg_patients"
            )
        return cls(layer, name)

    def listing_order(self) -> tuple[int, str]:
        """Return a sort key that orders tables by layer (upstream first), then by name."""
        return LAYERS.index(self.layer), self.name


Tables = Mapping[Table, DataFrame]


class Patches(NamedTuple):
    """Merge-on-read metadata: merge keys, base row count, patch folders, patch row count and patch count (`made`)."""

    keys: list[str]
    base_rows: int
    folders: Sequence[str] = ()
    rows: int = 0
    made: int = 0


@dataclass(frozen=True)
class _TableState:
    schema: dict
    folders: list[str]
    stamp: str | None = None
    patches: dict | None = None
    appends: int = 0


class MissingTable(KeyError):
    """Raised when a table does not exist in the warehouse."""


class PublishConflict(RuntimeError):
    """Raised when another job has published a conflicting change since the draft was opened."""


def _month_labels(months: Iterable[date | None]) -> list[str]:
    return [str(month or _NULL_MONTH_LABEL) for month in months]


def _month_partition_expr(table: Table) -> Column:
    return F.coalesce(
        month_of(table.month_column).cast("string"), F.lit(_NULL_MONTH_LABEL)
    )


def _parse_partition_month(folder: str) -> str | None:
    """Return the month partition value in a folder path, or None if the folder is unpartitioned."""
    return folder.partition(f"/{_MONTH_PARTITION_COLUMN}=")[2] or None


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else lookup(df, keys_df, keys_df.columns, "left_semi", match_nulls=True)
    )


class Snapshot(Mapping[Table, DataFrame]):
    """A point-in-time view of the tables. `marks` holds the job progress markers committed with them."""

    def __init__(self, spark: SparkSession, root: Folder, state: dict) -> None:
        self.spark = spark
        self.marks: dict[str, int] = dict(state["marks"])
        self._root = root
        self._stored = {
            name: _TableState(**entry) for name, entry in state["tables"].items()
        }

    def __contains__(self, table: Table) -> bool:
        return str(table) in self._stored

    def __getitem__(self, table: Table) -> DataFrame:
        return self._patched(table, self._read(table, self.folders(table)))

    def __iter__(self) -> Iterator[Table]:
        return iter(
            sorted(map(Table.parse, list(self._stored)), key=Table.listing_order)
        )

    def __len__(self) -> int:
        return len(self._stored)

    def folders(self, table: Table) -> list[str]:
        """Return the table's base folders relative to the warehouse root, or an empty list if it does not exist."""
        return self._stored[str(table)].folders if table in self else []

    def patches(self, table: Table) -> Patches | None:
        """Return the patches to apply to the table's base rows, or None if there are none."""
        entry = self._stored[str(table)].patches if table in self else None
        return Patches(**entry) if entry else None

    def used_folders(self) -> set[str]:
        """Return all base and patch folders referenced by any table, relative to the warehouse root."""
        patch_folders = [
            folder
            for table in self
            if (patches := self.patches(table))
            for folder in patches.folders
        ]
        return {folder for table in self for folder in self.folders(table)}.union(
            patch_folders
        )

    def stamp(self, table: Table) -> str | None:
        """Return the stamp the table was written with, or None if the table has changed since."""
        return self._stored[str(table)].stamp if table in self else None

    def read_or_empty(self, table: Table, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if it does not exist."""
        return (
            self[table]
            if table in self
            else create_local_df(self.spark, [], template_df.schema)
        )

    def read_months(self, table: Table, months: Iterable[date | None]) -> DataFrame:
        """Read the given months of a table, pruning all other month partitions."""
        labels = _month_labels(months)
        folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_month(folder) in (None, *labels)
        ]
        return self._read(table, folders).filter(
            _month_partition_expr(table).isin(labels)
        )

    def read_keys(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in `keys_df`. Only the key columns are scanned in files with no match.

        A key set too large to broadcast is first reduced to the keys present in the table, so a batch of mostly new
        keys does not shuffle full rows.
        """
        keys = keys_df.columns
        base_df = self._read(table, [])
        key_scans = []
        if folders := self.folders(table):
            key_scans.append(
                self._read(table, folders).select(*keys, "_metadata.file_path")
            )
        if patches := self.patches(table):
            key_scans.append(
                self._read_patches(table, patches).select(
                    *keys, F.lit("").alias("file_path")
                )
            )
        if not key_scans:
            return base_df
        matches = _filter_by_keys(union_all(key_scans), keys_df)
        if not fits_broadcast(keys_df):
            matches = materialize(matches)
            # Materialize the keys separately so Spark has accurate size statistics for them.
            keys_df = materialize(matches.select(*keys))
        if files := [
            escape_glob(unquote(uri))
            for (uri,) in matches.select("file_path").distinct().collect()
            if uri
        ]:
            base_df = self.spark.read.schema(base_df.schema).parquet(*files)
        return self._patched(table, base_df, only=keys_df)

    def read_unshared(self, table: Table, other: "Snapshot") -> DataFrame:
        """Read a table, skipping rows in files shared with `other` unless either snapshot has patched them."""
        shared_folders = [
            folder for folder in self.folders(table) if folder in other.folders(table)
        ]
        base_df = self._read(
            table,
            [folder for folder in self.folders(table) if folder not in shared_folders],
        )
        patched_keys = [
            snapshot._read_patches(table, patches).select(*patches.keys)
            for snapshot in (self, other)
            if (patches := snapshot.patches(table))
        ]
        if shared_folders and patched_keys:
            base_df = base_df.unionByName(
                _filter_by_keys(
                    self._read(table, shared_folders), union_all(patched_keys)
                )
            )
        return self._patched(table, base_df)

    def _patched(
        self, table: Table, base_df: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        base_df = _filter_by_keys(base_df, only)
        if not (patches := self.patches(table)):
            return base_df
        changes = _filter_by_keys(self._read_patches(table, patches), only)
        unchanged = lookup(
            base_df,
            changes.select(*patches.keys),
            patches.keys,
            "left_anti",
            match_nulls=True,
        )
        latest = (
            self._latest(changes, patches.keys) if len(patches.folders) > 1 else changes
        )
        return unchanged.unionByName(
            latest.filter(F.isnotnull("after")).select("after.*")
        )

    def _schema(self, table: Table) -> StructType:
        if table not in self:
            raise MissingTable(
                f"the warehouse at {self._root.path} has no table {table}"
            )
        return StructType.fromJson(self._stored[str(table)].schema)

    def _read_patches(self, table: Table, patches: Patches) -> DataFrame:
        row_type = self._schema(table)
        schema = (
            StructType([row_type[key] for key in patches.keys])
            .add("after", row_type)
            .add(PATCH_NUMBER, "integer")
        )
        return self._read(table, patches.folders, schema)

    @staticmethod
    def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        return changes.groupBy(*keys).agg(
            F.max_by("after", PATCH_NUMBER).alias("after")
        )

    def _read(
        self, table: Table, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema(table)
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[escape_glob(f"{self._root.path}/{f}") for f in folders]
        )


class Draft(Snapshot):
    """A writable snapshot that acts as a transaction. Its writes are visible only to itself until it is published."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        state: dict,
        written: dict[str, UniqueFolder],
    ) -> None:
        super().__init__(spark, root, state)
        self._base = state
        self._written = written

    def replace(
        self, table: Table, df: DataFrame, stamp: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._stored[str(table)] = _TableState(
            df.schema.jsonValue(), [self._write(table, df.write)], stamp
        )
        return self[table]

    def append(self, table: Table, df: DataFrame, *, widen: bool = False) -> DataFrame:
        """Append `df` to a table, creating it if needed, and return the appended rows as stored.

        With `widen`, the two schemas are merged and columns missing from either side are filled with nulls.
        An empty append adds no folder. Compaction is tiered: every 32 appended folders are compacted into one, as are
        every 32 of those, so streaming writes do not accumulate small files.
        """
        if self.patches(table):
            raise ValueError(
                f"{table} is merged by key, so rows cannot be appended to it"
            )
        if widen and table in self:
            df = union_all([self._read(table, []), df])
        else:
            self._require_same_columns(table, df)
        new_folders, _ = self._write_unless_empty(table, df)
        folders = self.folders(table) + new_folders
        appends = tier_appends = len(new_folders) + (
            self._stored[str(table)].appends if table in self else 0
        )
        while new_folders and tier_appends % _APPENDS_PER_FOLD == 0:
            to_compact = self._read(table, folders[-_APPENDS_PER_FOLD:], df.schema)
            folders[-_APPENDS_PER_FOLD:] = [self._write(table, to_compact.write)]
            tier_appends //= _APPENDS_PER_FOLD
        self._stored[str(table)] = _TableState(
            df.schema.jsonValue(), folders, appends=appends
        )
        return self._read(table, new_folders)

    def patch(
        self,
        table: Table,
        keys: Sequence[str],
        changes: DataFrame,
        is_new: Column | None = None,
    ) -> None:
        """Apply `changes` by `keys`: upsert the row in the `after` struct, or delete the key if `after` is null.

        Only the changes are written. The table is compacted once the patch row count reaches the base row count, so
        the amortized write cost is a few rows per change and read amplification is at most 2x.

        `is_new` identifies inserts. If they grow the table by more than 25%, they are written as base files instead
        of a patch, so that growth alone does not trigger compaction.
        """
        self._require_same_columns(table, changes.select("after.*"))
        prior = self.patches(table) or Patches(list(keys), self[table].count())
        if (
            is_new is not None
            and (num_inserts := changes.filter(is_new).count())
            > prior.base_rows * _BULK_INSERT_RATIO
        ):
            inserts = changes.filter(is_new)
            state = self._stored[str(table)]
            folders = [
                *state.folders,
                self._write(table, inserts.select("after.*").write),
            ]
            prior = prior._replace(base_rows=prior.base_rows + num_inserts)
            self._stored[str(table)] = _TableState(
                state.schema, folders, patches=state.patches and prior._asdict()
            )
            # A tombstone masks its key until a later patch supersedes it, so reinserted keys must be patched too.
            deleted_keys = (
                self._read_patches(table, prior).filter(F.isnull("after")).select(*keys)
            )
            reinserts = lookup(
                inserts, deleted_keys, keys, "left_semi", match_nulls=True
            )
            changes = changes.filter(~is_new).unionByName(reinserts)
        patch_number = F.lit(prior.made).alias(PATCH_NUMBER)
        new_folders, num_rows = self._write_unless_empty(
            table, changes.select(*keys, "after", patch_number)
        )
        if not num_rows:
            return
        patches = prior._replace(
            folders=[*prior.folders, *new_folders],
            rows=prior.rows + num_rows,
            made=prior.made + 1,
        )
        if len(patches.folders) > _MOST_PATCH_FOLDERS:
            compacted = self._latest(self._read_patches(table, patches), keys).select(
                "*", patch_number
            )
            patches = patches._replace(folders=[self._write(table, compacted.write)])
        self._stored[str(table)] = replace(
            self._stored[str(table)], stamp=None, patches=patches._asdict()
        )
        if patches.rows >= patches.base_rows:
            self.replace(table, self[table])

    def replace_months(
        self, table: Table, months: Iterable[date | None], df: DataFrame
    ) -> None:
        """Overwrite the given month partitions with `df`, creating the table if needed. Other partitions are retained.

        An unpartitioned table is partitioned by month at this point, so full builds avoid that cost.
        """
        self._require_same_columns(table, df)
        labels = _month_labels(months)
        retained = [
            folder
            for folder in self.folders(table)
            if _parse_partition_month(folder) not in (None, *labels)
        ]
        if unpartitioned := [
            folder
            for folder in self.folders(table)
            if _parse_partition_month(folder) is None
        ]:
            df = df.unionByName(
                self._read(table, unpartitioned).filter(
                    ~_month_partition_expr(table).isin(labels)
                )
            )
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        by_month = df.withColumn(
            _MONTH_PARTITION_COLUMN, _month_partition_expr(table)
        ).hint("rebalance", _MONTH_PARTITION_COLUMN)
        parent = self._write(table, by_month.write.partitionBy(_MONTH_PARTITION_COLUMN))
        new_folders = [
            f"{parent}/{entry.name}"
            for entry in self._root.entries(parent)
            if entry.is_folder
        ]
        self._stored[str(table)] = _TableState(
            df.schema.jsonValue(), retained + new_folders
        )

    def drop(self, table: Table) -> None:
        """Drop a table if it exists. Its files are retained for readers of earlier snapshots."""
        self._stored.pop(str(table), None)

    def applied_to(self, state: dict) -> dict:
        """Return the latest warehouse `state` with this draft's changes applied, or raise `PublishConflict`."""
        tables = {
            name: asdict(table_state) for name, table_state in self._stored.items()
        }
        merged = {}
        for section, entries in (("tables", tables), ("marks", self.marks)):
            base, latest = self._base[section], state[section]
            changed = {
                name: entries.get(name)
                for name in base | entries
                if entries.get(name) != base.get(name)
            }
            if conflicts := [
                name for name in changed if latest.get(name) != base.get(name)
            ]:
                raise PublishConflict(
                    f"another job has changed {', '.join(conflicts)}; run this one again"
                )
            merged[section] = {
                name: entry
                for name, entry in (latest | changed).items()
                if entry is not None
            }
        return merged

    def _require_same_columns(self, table: Table, df: DataFrame) -> None:
        if (
            table in self
            and self._schema(table).simpleString() != df.schema.simpleString()
        ):
            raise ValueError(
                f"{table} holds {self._schema(table).simpleString()}, not {df.schema.simpleString()}"
            )

    def _write(self, table: Table, writer: DataFrameWriter) -> str:
        output_folder = UniqueFolder(
            self.spark, f"{self._root.path}/{table.layer}/{table.name}"
        )
        folder = f"{table.layer}/{table.name}/{output_folder.name}"
        self._written[folder] = output_folder
        writer.parquet(output_folder.path)
        return folder

    def _write_unless_empty(self, table: Table, df: DataFrame) -> tuple[list[str], int]:
        folder = self._write(table, df.write)
        if num_rows := self._read(table, [folder], df.schema).count():
            return [folder], num_rows
        self._written.pop(folder).remove()
        return [], 0


class Warehouse:
    """A set of versioned tables at one location. An empty or missing location is treated as an empty warehouse."""

    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.path
        self._written: dict[str, UniqueFolder] = {}
        manifests = [
            entry.name
            for entry in self._root.entries(_VERSIONS_DIR)
            if entry.name.endswith(".json")
        ]
        self._known_version = (
            int(manifests[-1].removesuffix(".json")) if manifests else 0
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in scratch space that is deleted when the application ends."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def __getitem__(self, table: Table) -> DataFrame:
        return self.snapshot()[table]

    def version(self) -> int:
        """Return the current version, which equals the number of published drafts."""
        version = self._known_version
        while self._root.exists(self._version_file(version + 1)):
            version += 1
        self._known_version = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at `version` (the latest by default), isolated from later commits."""
        state = self._state(self.version())
        if version is not None and version < state["marks"].get(_OLDEST_VERSION, 0):
            raise LookupError(
                f"version {version} of the warehouse at {self.location} has been erased"
            )
        return Snapshot(
            self.spark, self._root, state if version is None else self._state(version)
        )

    def kept_versions(self) -> range:
        """Return the versions available for time travel, newest first."""
        return range(
            self.version(), self.snapshot().marks.get(_OLDEST_VERSION, 1) - 1, -1
        )

    def forget_history(self) -> None:
        """Permanently expire all earlier versions and delete unreferenced folders written by this instance."""
        with self.change() as draft:
            draft.marks[_OLDEST_VERSION] = self.version() + 1
        referenced = {
            folder.partition(f"/{_MONTH_PARTITION_COLUMN}=")[0]
            for folder in draft.used_folders()
        }
        for folder in self._written.keys() - referenced:
            self._written.pop(folder).remove()

    def draft(self) -> Draft:
        """Open a draft based on the latest version."""
        return Draft(self.spark, self._root, self._state(self.version()), self._written)

    def publish(self, draft: Draft) -> None:
        """Commit all of a draft's writes atomically."""
        with self._publishing:
            version = self.version()
            state = draft.applied_to(self._state(version))
            self._root.create_text(self._version_file(version + 1), json.dumps(state))

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and publish it when the `with` block exits without an exception."""
        draft = self.draft()
        yield draft
        self.publish(draft)

    def replace(
        self, table: Table, df: DataFrame, stamp: str | None = None
    ) -> DataFrame:
        """Overwrite and publish a single table, and return the stored rows."""
        with self.change() as draft:
            return draft.replace(table, df, stamp)

    def _state(self, version: int) -> dict:
        return (
            json.loads(self._root.read_text(self._version_file(version)))
            if version
            else {"tables": {}, "marks": {}}
        )

    @staticmethod
    def _version_file(version: int) -> str:
        return f"{_VERSIONS_DIR}/{version:010}.json"
