"""Spark session setup for the CLI, and helpers for running Spark jobs concurrently."""

import secrets
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"

# These settings tune performance and memory usage; they do not affect results.
SETTINGS = {
    # AQE splits skewed join partitions. Above 2,000 partitions it needs accurateBlockSkewedFactor to detect them.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state covers every appointment and alert, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A merge batch compiles more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SECRET_SETTING = "spark.wardhouse.secret"

_CONCURRENT_JOBS = 4


def create_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("wardhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the session config, generating and storing a random one if unset."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex())
    return spark.conf.get(SECRET_SETTING)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results. A failure is raised after all jobs finish."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run `job` concurrently for each item and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *[partial(job, item) for item in items]),
            strict=True,
        )
    )
