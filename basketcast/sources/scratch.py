"""Materialize intermediate tables to the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketcast.session import is_local
from basketcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names; Spark's own checkpoints are pointed at it too.

    Only a local session may leave it unset, and then gets a temporary folder. On a cluster such a
    folder would not be visible to the other machines.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = f"{tempfile.gettempdir()}/basketcast-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/basketcast-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table that is kept until the application or `short_lived_scratch` exits.

    Besides truncating the lineage, this gives Spark accurate size statistics. A later join broadcasts the
    table only if it is actually small, and otherwise uses a shuffle that allows skewed partitions to be split.
    """
    return _store(rows, _cleanup_stack.get(), partition_by)


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables that `build` created."""
    outer_stack = _cleanup_stack.get()
    with short_lived_scratch():
        return _store(build(), outer_stack)


def _store(
    rows: DataFrame, cleanup_stack: ExitStack | None, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    folder = unique_scratch_path(spark, "scratch")
    delete_folder = files.make_temporary_folder(spark, folder)
    if cleanup_stack:
        cleanup_stack.callback(delete_folder)
    rows.write.options(**files.PARQUET_OPTIONS).parquet(
        f"{folder}/rows", partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the tables materialized in a block or decorated job on exit. Its result must be saved before then."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
