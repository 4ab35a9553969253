"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.files import TemporaryFolder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a `with` block on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the scope or application exits."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"wardhouse-{purpose}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage. It is read back with `spark`, which defaults to its own session.

    The result is stored as Parquet, so downstream steps get column pruning and accurate sizes for join planning.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "step") + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
