"""Maintenance tasks for a warehouse written to by incremental and streaming jobs."""

from wardhouse.sources.files import Folder
from wardhouse.sources.warehouse import LAYERS, Table, Warehouse


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact the small files left by repeated appends by rewriting the table with balanced partitions."""
    with warehouse.change() as draft:
        draft.replace(table, draft[table].hint("rebalance"))


def find_unreferenced_folders(warehouse: Warehouse, keep_versions: int) -> list[str]:
    """Return the data folders not referenced by the latest versions: superseded data and output of failed jobs.

    The warehouse never deletes files written by another run. These folders are safe to remove while no job is writing.
    """
    snapshots = map(
        warehouse.snapshot, warehouse.kept_versions()[: max(keep_versions, 1)]
    )
    referenced = {
        folder for snapshot in snapshots for folder in snapshot.used_folders()
    }
    root = Folder(warehouse.spark, warehouse.location)

    def find_unreferenced_under(parent: str) -> list[str]:
        unreferenced = []
        for folder in (
            f"{parent}/{entry.name}"
            for entry in root.entries(parent)
            if entry.is_folder
        ):
            if any(path.startswith(f"{folder}/") for path in referenced):
                unreferenced += find_unreferenced_under(folder)
            elif folder not in referenced:
                unreferenced.append(f"{root.path}/{folder}")
        return unreferenced

    return [folder for layer in LAYERS for folder in find_unreferenced_under(layer)]
