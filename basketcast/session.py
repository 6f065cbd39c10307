"""Spark session setup for the CLI, and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen compiles slowly for wide feature tables, and long runs reuse many generated classes.
    "spark.sql.codegen.maxFields": "30",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming queries never expire state, so the state store must be able to spill to disk.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "basketcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `SESSION_SETTINGS`, extended or overridden by `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as "64m", in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(name)
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a block. The overrides are also visible to other threads using the session."""
    overrides = {
        name: str(value)
        for name, value in settings.items()
        if spark.conf.get(name, None) != str(value)
    }
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int | None = None
) -> list[T]:
    """Run independent actions concurrently to use idle cores, at most `max_workers` at a time (default: all).

    Results are returned in the order of `actions`. The threads inherit the caller's job group, so
    cancelling the caller cancels them too. Their intermediate tables have the same lifetime as the caller's.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
