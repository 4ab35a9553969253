"""Export data as a plain directory of files that any program can read, replacing the previous export.

Each export is staged in its own hidden directory, which retains a manifest of its files. Once the write completes,
files from previous exports are archived back to their hidden directories and the new files are published. Nothing is
deleted, and files not listed in any manifest are never touched.
"""

import json
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.files import Folder, escape_glob

# RFC 4180: embedded quotes are doubled, and whitespace is part of the value. Spark's defaults differ on both.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ROWS_PER_FILE = 500_000

_EXPORTS_DIR = "_exports"
_MANIFEST_FILE = "_files.json"


def _list_export_dirs(folder: Folder) -> list[str]:
    return [
        f"{_EXPORTS_DIR}/{entry.name}"
        for entry in folder.entries(_EXPORTS_DIR)
        if entry.name.isdecimal()
    ]


def _visible_export_files(folder: Folder) -> dict[str, str]:
    """Map each visible file listed in an export's manifest to that export's hidden directory."""
    visible_names = {entry.name for entry in folder.entries()}
    paths = {
        export_dir: f"{export_dir}/{_MANIFEST_FILE}"
        for export_dir in _list_export_dirs(folder)
    }
    manifests = {
        export_dir: json.loads(folder.read_text(path))
        for export_dir, path in paths.items()
        if folder.exists(path)
    }
    return {
        name: export_dir
        for export_dir, names in manifests.items()
        for name in names
        if name in visible_names
    }


def replace_export(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a new staging directory, then replace the previous export with its files. Roll back on failure."""
    folder = Folder(spark, path)
    latest_version = max(
        (
            int(export_dir.rpartition("/")[2])
            for export_dir in _list_export_dirs(folder)
        ),
        default=0,
    )
    export_dir = f"{_EXPORTS_DIR}/{latest_version + 1:06}"
    write(f"{folder.path}/{export_dir}")
    file_names = [entry.name for entry in folder.entries(export_dir)]
    archive_moves = [
        (name, f"{archive_dir}/{name}")
        for name, archive_dir in _visible_export_files(folder).items()
    ]
    folder.create_text(f"{export_dir}/{_MANIFEST_FILE}", json.dumps(file_names))
    with ExitStack() as rollback:
        for source, target in archive_moves + [
            (f"{export_dir}/{name}", name) for name in file_names
        ]:
            folder.move(source, target)
            rollback.callback(folder.move, target, source)
        rollback.pop_all()


def list_exported_files(spark: SparkSession, path: str) -> list[str]:
    """Return the file paths of the current export at `path`, glob-escaped for Spark readers."""
    folder = Folder(spark, path)
    if not (file_names := _visible_export_files(folder)):
        raise FileNotFoundError(f"there is no export in {path}")
    return [escape_glob(f"{folder.path}/{name}") for name in file_names]


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Export `df` losslessly as UTF-8 CSV files with headers. Reading them in file name order preserves row order.

    Multiline CSV files are not splittable across tasks, so each file is limited to `rows_per_file` rows.
    """
    # With a single column, an unquoted null would produce an empty line, which readers skip.
    writer = df.write.options(
        quoteAll=len(df.columns) == 1, maxRecordsPerFile=rows_per_file, **_DIALECT
    )
    replace_export(df.sparkSession, path, writer.csv)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current CSV export at `path` with all columns as strings."""
    return spark.read.csv(list_exported_files(spark, path), multiLine=True, **_DIALECT)
